"""Multiplicative models of incident counts: condition relativities and a daily forecast.

Spark aggregates the rows to counts per cell: 120 cells for the conditions and one per calendar
day for the forecast. Poisson regression on these counts is equivalent to a row-level fit.
"""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.analytics.dashboard import compute_incident_rates
from haulsight.functions.scores import CATEGORY_POINTS
from haulsight.operators.reshape import grand_total
from haulsight.plans.analytical import read_analytical, read_trip_facts
from haulsight.session import materialise
from haulsight.sources.tables import create_local_dataframe

# Each column's scored levels, safest first. The safest is the reference level, with relativity 1.
LEVELS = {
    column: sorted(points, key=points.get) for column, points in CATEGORY_POINTS.items()
}
FORECAST_START = date(2025, 12, 1)
FORECAST_DAYS = 28
SHARE_HALF_LIFE_DAYS = 180
MAX_NEWTON_STEPS = 200
# Forecast multipliers shrink towards 1, with a penalty of one incident plus this share of the total.
SHRINKAGE = 1e-5


def fit_poisson(
    design: np.ndarray, counts: np.ndarray, exposure: np.ndarray, ridge: float = 0
) -> np.ndarray | None:
    """Fit a Poisson regression by Newton's method and return the coefficients (log multipliers).

    Return None if there is no finite solution: a fitted rate then tends to zero and the Hessian
    becomes ill-conditioned. Raise `ArithmeticError` if the fit otherwise fails to converge.
    """
    coefs = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        fitted = exposure * np.exp(design @ coefs)
        hessian = (design.T * fitted) @ design + ridge * np.eye(len(coefs))
        if np.linalg.cond(hessian) > 1e13:
            return None
        step = np.linalg.solve(hessian, design.T @ (counts - fitted) - ridge * coefs)
        coefs += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            return coefs
    raise ArithmeticError(
        f"The Poisson fit did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _solve_relativities(cells: pd.DataFrame) -> tuple[float, dict] | None:
    """Return the base rate and relativities by (column, level), or None if no unique fit exists."""
    levels = [(column, level) for column in LEVELS for level in LEVELS[column]]
    one_hot = np.column_stack([cells[column] == level for column, level in levels])
    is_reference = np.array([level == LEVELS[column][0] for column, level in levels])
    counts = cells.incident_rows.to_numpy(float)
    exposure = cells.row_count.to_numpy(float)
    # A level without incidents has relativity 0, identifiable only from a cell with no other such level.
    is_zero = counts @ one_hot == 0
    zero_levels_per_cell = one_hot[:, is_zero].sum(axis=1)
    if (
        is_zero & (is_reference | ~one_hot[zero_levels_per_cell == 1].any(axis=0))
    ).any():
        return None
    cell_mask = zero_levels_per_cell == 0
    level_mask = ~is_zero & ~is_reference
    design = np.column_stack([np.ones(len(cells)), one_hot[:, level_mask]])
    coefs = fit_poisson(design[cell_mask], counts[cell_mask], exposure[cell_mask])
    if coefs is None:
        return None
    relativities = is_reference.astype(float)
    relativities[level_mask] = np.exp(coefs[1:])
    return np.exp(coefs[0]), dict(zip(levels, relativities, strict=True))


def fit_relativities(df: DataFrame) -> DataFrame:
    """Jointly fit incident multipliers for the scored weather, road type and time-of-day levels."""
    for column, levels in LEVELS.items():
        df = df.where(F.col(column).isin(levels))
    cells = compute_incident_rates(df, *LEVELS).toArrow().to_pandas()
    base_rate, relativities = _solve_relativities(cells) or (None, {})
    results = []
    for column, levels in LEVELS.items():
        for level in levels:
            counts = cells.loc[
                cells[column] == level, ["row_count", "incident_rows"]
            ].sum()
            results.append(
                (column, level, *counts, relativities.get((column, level)), base_rate)
            )
    return create_local_dataframe(
        df.sparkSession,
        results,
        "column_name string, level string, row_count bigint, incident_rows bigint,"
        " relativity double, base_rate double",
    )


def _forecast_fleet(history: dict[date, int], start: date, days: int) -> list[float]:
    """Forecast daily fleet incidents as weekday factor * month factor * the latest year's level."""
    if not any(history.values()):
        return [0.0] * days
    # A day without trips counts as zero if its week has trips, and as missing otherwise.
    weeks_back = {((start - day).days - 1) // 7 for day in history}
    offsets = [-7 * week - day for week in sorted(weeks_back) for day in range(1, 8)]
    past = [
        start + timedelta(offset)
        for offset in offsets
        if start.toordinal() + offset > 0
    ]
    future = [start + timedelta(offset) for offset in range(days)]
    features = [
        (d.weekday(), d.month, max((start - d).days - 1, 0) // 364)
        for d in past + future
    ]
    design = pd.get_dummies(pd.DataFrame(features, dtype=str)).to_numpy(float)
    counts = np.array([history.get(day, 0) for day in past], float)
    # Normalise by the mean daily count so the fit is equally well conditioned for any fleet size.
    ridge = 1 / counts.mean() + SHRINKAGE * len(past)
    coefs = fit_poisson(
        design[:-days], counts / counts.mean(), np.ones(len(past)), ridge
    )
    if coefs is None:
        raise ArithmeticError(
            "The calendar pattern of the incidents could not be fitted"
        )
    return (counts.mean() * np.exp(design[-days:] @ coefs)).tolist()


def forecast_regions(
    df: DataFrame, start: date = FORECAST_START, days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast each region's daily incidents from `start`, training only on earlier dates.

    Seasonality is fitted on the whole fleet because small regions have too little data. The fleet
    forecast is then allocated by each region's recency-weighted share of incidents. `baseline` is
    a seasonal naive forecast that repeats the last week of the history.
    """
    offset_sql = f"datediff(trip_date, date'{start}') as day"
    daily = compute_incident_rates(df, "region", "trip_date")
    daily = materialise(
        daily.selectExpr("region", "trip_date", offset_sql, "incident_rows as hits")
    )
    history = daily.where("day < 0")
    fleet = _forecast_fleet(
        dict(history.groupBy("trip_date").sum("hits").collect()), start, days
    )
    decayed_sum_sql = f"sum(hits * pow(2, day / {SHARE_HALF_LIFE_DAYS}))"
    share = F.coalesce(
        F.try_divide("recent", grand_total(history, decayed_sum_sql)), F.lit(0)
    )
    actual = daily.where(f"day between 0 and {days - 1}").selectExpr(
        "region", "day", "hits actual"
    )
    last_week = history.where("day >= -7").selectExpr(
        "region", "day + 7 as weekday", "hits as baseline"
    )
    return (
        history.groupBy("region")
        .agg(F.expr(f"{decayed_sum_sql} as recent"))
        .select(
            "region",
            share.alias("share"),
            F.posexplode(F.lit(fleet)).alias("day", "fleet"),
        )
        .selectExpr("*", "day % 7 as weekday")
        .join(actual, ["region", "day"], "left")
        .join(last_week, ["region", "weekday"], "left")
        .selectExpr(
            "region",
            f"date_add(date'{start}', day) as forecast_date",
            "coalesce(actual, 0) as actual",
            "coalesce(baseline, 0) as baseline",
            "share * fleet as forecast",
        )
    )


def condition_relativities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit joint multipliers for weather, road and time of day to validate the manual scores."""
    return fit_relativities(read_trip_facts(spark, data_dir))


def incident_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of daily incidents per region, alongside the actual counts."""
    return forecast_regions(read_analytical(spark, data_dir))
