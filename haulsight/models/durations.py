"""Detect trips whose duration passes the range check but is an outlier for their distance."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.functions.numeric import valid_sql
from haulsight.sources.tables import read_table

Z_LIMIT = 4
PERFECT_FIT = 1e-9


def flag_duration_outliers(trips: DataFrame, z_limit: float = Z_LIMIT) -> DataFrame:
    """Regress log duration on log distance; return trips whose residual |z| exceeds `z_limit`."""
    valid_trips = trips.filter(
        f"{valid_sql('trips', 'distance_km')} > 0 and {valid_sql('trips', 'duration_min')} > 0"
    ).selectExpr("*", "ln(distance_km) as x", "ln(duration_min) as y")
    has_variance, slope, intercept = valid_trips.selectExpr(
        "min(x) < max(x)", "regr_slope(y, x)", "regr_intercept(y, x)"
    ).first()
    fitted = f"({intercept}d + {slope}d * x)" if has_variance else "y"
    # Compute RMSE from the residuals: derived from moments, a perfect fit would give about 1e-8.
    rmse = valid_trips.selectExpr(
        f"coalesce(sqrt(avg(pow(y - {fitted}, 2))), 0)"
    ).first()[0]
    z_score = f"(y - {fitted}) / {rmse}d" if rmse >= PERFECT_FIT else "0d"
    return valid_trips.filter(f"abs({z_score}) > {z_limit}").selectExpr(
        "trip_id",
        "driver_id",
        "distance_km",
        "duration_min",
        f"exp({fitted}) as expected_min",
        f"{z_score} as z_score",
        f"if({z_score} < 0, 'too_fast', 'too_slow') as kind",
    )


def unusual_trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model duration as a function of distance and flag implausibly fast or slow trips."""
    return flag_duration_outliers(read_table(spark, data_dir, "trips"))
