"""Estimate separate driver and vehicle effects on incident risk.

The model is a ridge regression with one effect per driver and one per vehicle. There can be
billions of effects, so they stay in DataFrames throughout. Given the vehicle effects, each driver
effect is a shrunken mean. Eliminating the driver effects leaves a linear system in the vehicle
effects, which is solved with the conjugate gradient method.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.analytics.outcomes import read_outcomes
from haulsight.operators.joins import lookup_join, repeated_lookups
from haulsight.session import materialise, materialise_with_metrics, temporary_folder

PENALTY = 50
TOLERANCE = 1e-9
MAX_PASSES = 500

# Joins a per-driver or per-vehicle DataFrame onto the driver-vehicle pairs.
Lookup = Callable[[DataFrame], DataFrame]


class DriverVehicleCounts:
    """Sufficient statistics for the fit: trip and incident trip counts per driver-vehicle pair."""

    def __init__(self, trips: DataFrame, penalty: float):
        self.penalty = penalty
        pairs, self.mean = materialise_with_metrics(
            trips.filter("driver_id is not null and vehicle_id is not null")
            .groupBy("driver_id", "vehicle_id")
            .agg(F.expr("count(*) as n"), F.expr("sum(had_incident) as hits")),
            F.expr("coalesce(sum(hits) / sum(n), 0)"),
        )
        self.pairs = pairs.selectExpr("*", f"hits - n * {self.mean}d as excess")


def _solve_vehicle_effects(
    counts: DriverVehicleCounts,
    tolerance: float,
    join_drivers: Lookup,
    join_vehicles: Lookup,
) -> DataFrame:
    """Solve for the vehicle effects by conjugate gradients, preconditioned by vehicle weight.

    The solver state is materialised to two alternating folders.
    """

    def with_driver_mean(pairs: DataFrame, value_sql: str) -> DataFrame:
        """Return each pair with `taken`, its driver's shrunken per-trip mean of `value_sql`."""
        shrunken_mean = F.expr(
            f"sum({value_sql}) / (sum(n) + {counts.penalty}d) as taken"
        )
        return join_drivers(pairs.groupBy("driver_id").agg(shrunken_mean))

    state_dirs = [
        temporary_folder(counts.pairs.sparkSession, "effects") for _ in range(2)
    ]
    state = (
        with_driver_mean(counts.pairs, "excess")
        .groupBy("vehicle_id")
        .agg(
            F.expr(f"sum(n) + {counts.penalty}d as weight"),
            F.expr("sum(excess - n * taken) as residual"),
        )
        .selectExpr("*", "0d as effect", "residual / weight as direction")
    )
    state = materialise(state, path=state_dirs[1])
    for iteration in range(MAX_PASSES):
        pair_directions = join_vehicles(state.select("vehicle_id", "direction"))
        by_vehicle = with_driver_mean(pair_directions, "n * direction").groupBy(
            "vehicle_id"
        )
        state, max_residual, residual_sq, curvature, cross_term, image_sq = (
            materialise_with_metrics(
                state.join(
                    by_vehicle.agg(F.expr("sum(n * taken) as absorbed")), "vehicle_id"
                )
                .selectExpr("*", "weight * direction - absorbed as image")
                .drop("absorbed"),
                F.expr("coalesce(max(abs(residual)), 0)"),
                F.expr("sum(residual * residual / weight)"),
                F.expr("sum(direction * image)"),
                F.expr("sum(residual * image / weight)"),
                F.expr("sum(image * image / weight)"),
                path=state_dirs[iteration % 2],
            )
        )
        # The matrix is diagonally dominant by a margin of the penalty, which bounds the error.
        if max_residual <= tolerance * counts.penalty:
            return state.select("vehicle_id", "effect")
        alpha = residual_sq / curvature
        beta = (
            residual_sq - 2 * alpha * cross_term + alpha * alpha * image_sq
        ) / residual_sq
        state = state.selectExpr(
            "vehicle_id",
            "weight",
            f"residual - {alpha}d * image as residual",
            f"effect + {alpha}d * direction as effect",
            f"(residual - {alpha}d * image) / weight + {beta}d * direction as direction",
        )
    raise ArithmeticError(f"The effects did not converge in {MAX_PASSES} passes")


def estimate_adjusted_rates(
    trips: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Estimate each driver's and vehicle's `adjusted_rate`: the fleet mean plus its own effect.

    `penalty` acts as a pseudo-count of average trips for each driver and vehicle. The numerical
    error of each rate is at most `tolerance`.
    """
    counts = DriverVehicleCounts(trips, penalty)
    with (
        repeated_lookups(counts.pairs, "driver_id") as join_drivers,
        repeated_lookups(counts.pairs, "vehicle_id") as join_vehicles,
    ):
        vehicle_effects = _solve_vehicle_effects(
            counts, tolerance, join_drivers, join_vehicles
        )
    pairs = lookup_join(counts.pairs, vehicle_effects, "vehicle_id", "inner")

    def aggregate_rates(entity: str, effect_sql: str) -> DataFrame:
        keys = (
            F.lit(entity).alias("member_type"),
            F.col(f"{entity}_id").alias("member_id"),
        )
        return pairs.groupBy(*keys).agg(
            F.expr("sum(n) as trip_count"),
            F.expr("sum(hits) as incident_trips"),
            F.expr(f"{counts.mean}d + {effect_sql} as adjusted_rate"),
        )

    driver_rates = aggregate_rates(
        "driver", f"sum(excess - n * effect) / (sum(n) + {penalty}d)"
    )
    return driver_rates.unionByName(aggregate_rates("vehicle", "max(effect)"))


def driver_vehicle_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate the incident risk of each driver from that of the vehicles they use."""
    return estimate_adjusted_rates(read_outcomes(spark, data_dir))
