"""Driver segmentation by trip length, night driving and speeding, for targeted coaching."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.functions.numeric import valid_sql
from haulsight.session import materialise, run_concurrently
from haulsight.sources.tables import read_table, create_local_dataframe
from haulsight.sources.warehouse import Warehouse

FEATURE_COLUMNS = ("mean_km", "night_share", "speeding_share")
NUM_SEGMENTS = 4
SEEDS = (1, 2, 3)
DRIVERS_PER_TASK = 20_000


def compute_driver_features(trips: DataFrame) -> DataFrame:
    """Compute mean distance, night share and speeding share per driver from valid-distance trips."""
    return (
        trips.filter(
            f"driver_id is not null and {valid_sql('trips', 'distance_km')} is not null"
        )
        .groupBy("driver_id")
        .agg(
            # A decimal sum is independent of row order, which keeps the segments deterministic.
            F.expr(
                "double(sum(cast(distance_km as decimal(18, 12)))) / count(*) as mean_km"
            ),
            F.expr("count_if(time_of_day = 'Night') / count(*) as night_share"),
            F.expr("count_if(speed_violation) / count(*) as speeding_share"),
        )
    )


def _fit_best_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Return the lowest-cost model across seeds, since one run can end in a poor local minimum."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, initSteps=4, maxIter=100, tol=0.002
        ).fit(points)

    models = run_concurrently(points.sparkSession, fit, SEEDS)
    return min(models, key=lambda model: round(model.summary.trainingCost, 6))


def segment_drivers(
    warehouse: Warehouse, trips: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign each driver a `segment` using k-means on standardised features.

    Saves the cluster centres and scaling parameters. Segments are numbered from 1 in ascending
    order of their centre's trip length.
    """
    spark = warehouse.spark
    features = materialise(compute_driver_features(trips))
    scaling_df = warehouse.replace(
        "driver_segment_scaling",
        features.unpivot([], list(FEATURE_COLUMNS), "habit", "value")
        .groupBy("habit")
        .agg(
            F.expr("avg(value) as mean"),
            F.expr("if(min(value) < max(value), stddev_pop(value), 0) as deviation"),
            F.expr("count(*) as drivers"),
        ),
    )
    stats = {row.habit: row for row in scaling_df.collect()}
    if not stats:
        return features.withColumn("segment", F.lit(1))
    standardised = [
        (F.col(c) - stats[c].mean) / (stats[c].deviation or 1) for c in FEATURE_COLUMNS
    ]
    # Seeded initialisation samples by position, so partitioning and order must be deterministic.
    points = (
        features.repartition(
            1 + stats["mean_km"].drivers // DRIVERS_PER_TASK, "driver_id"
        )
        .sortWithinPartitions("driver_id")
        .withColumn("features", array_to_vector(F.array(*standardised)))
    )
    model = _fit_best_kmeans(points, num_segments)
    centres = [tuple(centre.tolist()) for centre in model.clusterCenters()]
    labels = [1 + sorted(centres).index(centre) for centre in centres]
    schema = "segment int, " + ", ".join(
        f"{column} double" for column in FEATURE_COLUMNS
    )
    centre_rows = [
        (label, *centre) for label, centre in zip(labels, centres, strict=True)
    ]
    warehouse.replace(
        "driver_segment_centres",
        create_local_dataframe(spark, centre_rows, schema).coalesce(1),
    )
    segment = F.get(F.lit(labels), "prediction").alias("segment")
    return model.transform(points).select("driver_id", *FEATURE_COLUMNS, segment)


def driver_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster drivers into four segments by trip length, night driving and speeding."""
    return segment_drivers(
        Warehouse(spark, output_dir), read_table(spark, data_dir, "trips")
    )
