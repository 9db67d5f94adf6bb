"""The twelve risk scores, each on a nominal scale of 0 (safe) to 10 (risky).

A score is a Spark SQL expression over one source column. Scores that copy or invert a measure
are not clamped, so out-of-range values stay visible downstream.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from haulsight.functions.numeric import rounded_sql
from haulsight.functions.sql_text import literal

# Manually assigned points per category, looked up by exact string match.
CATEGORY_POINTS = {
    "weather_condition": {
        "Clear": 1,
        "Windy": 3,
        "Rainy": 6,
        "Foggy": 7,
        "Snowy": 8,
        "Stormy": 10,
    },
    "road_type": {"Highway": 4, "Urban": 5, "Rural": 6, "Coastal": 7, "Mountain": 9},
    "time_of_day": {"Morning": 3, "Afternoon": 2, "Evening": 6, "Night": 9},
}
DEFAULT_SCORE = 5


class RiskFactor(NamedTuple):
    """A risk score's column name, dashboard label and SQL expression."""

    column: str
    label: str
    sql: str


def clamp_score_sql(value: str) -> str:
    """Return SQL that clamps `value` to 0-10. Unlike `least`, it preserves nulls."""
    return f"case when {value} < 0 then 0 when {value} > 10 then 10 else {value} end"


def invert_score_sql(value: str) -> str:
    """Return SQL that inverts a higher-is-better measure, rounded half to even to two decimals."""
    return rounded_sql(f"10 - {value}", 2)


def category_score_sql(column: str, points: Mapping[str, int] | None = None) -> str:
    """Return SQL that looks up a category in `points`, using `DEFAULT_SCORE` if unknown or null."""
    points = points or CATEGORY_POINTS[column]
    cases = " ".join(
        f"when {literal(category)} then {points[category]}" for category in points
    )
    return f"case {column} {cases} else {DEFAULT_SCORE} end"


def flag_score_sql(column: str, *, if_true: int, if_false: int, if_missing: int) -> str:
    """Return SQL that scores a nullable boolean column."""
    return f"if({column} is null, {if_missing}, if({column}, {if_true}, {if_false}))"


# Null flags are scored as true: cargo is assumed compliant and a speed violation is assumed.
RISK_FACTORS = (
    RiskFactor(
        "risk_driver_age",
        "Driver Age",
        "case when driver_age < 25 then 8 when driver_age > 55 then 6 else 3 end",
    ),
    RiskFactor(
        "risk_experience",
        "Driver Experience",
        invert_score_sql(clamp_score_sql("experience_years")),
    ),
    RiskFactor("risk_fatigue", "Fatigue Score", "fatigue_score"),
    RiskFactor("risk_vehicle_age", "Vehicle Age", clamp_score_sql("vehicle_age / 2")),
    RiskFactor(
        "risk_maintenance", "Maintenance", invert_score_sql("maintenance_score")
    ),
    RiskFactor(
        "risk_cargo",
        "Cargo Compliance",
        flag_score_sql("cargo_weight_compliance", if_true=0, if_false=8, if_missing=0),
    ),
    RiskFactor(
        "risk_weather", "Weather Condition", category_score_sql("weather_condition")
    ),
    RiskFactor("risk_road_type", "Road Type", category_score_sql("road_type")),
    RiskFactor("risk_visibility", "Visibility", invert_score_sql("visibility_score")),
    RiskFactor(
        "risk_speed",
        "Speed Violation",
        flag_score_sql("speed_violation", if_true=9, if_false=1, if_missing=9),
    ),
    RiskFactor("risk_route", "Route Risk Rating", "route_risk_rating"),
    RiskFactor("risk_time_of_day", "Time of Day", category_score_sql("time_of_day")),
)
RISK_COLUMNS = tuple(factor.column for factor in RISK_FACTORS)


def with_risk_scores(
    df: DataFrame, factors: Sequence[RiskFactor] = RISK_FACTORS
) -> DataFrame:
    """Add one column per risk factor to trips joined with their driver, vehicle and conditions."""
    return df.selectExpr(
        "*", *(f"{factor.sql} as {factor.column}" for factor in factors)
    )
