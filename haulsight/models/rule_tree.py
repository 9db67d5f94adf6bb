"""A shallow decision tree with exact thresholds that can be read as a small set of rules.

Spark ML's trees evaluate a sample of binned thresholds. This one evaluates every distinct value,
with one pass over the data per level, so the rules are deterministic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from haulsight.analytics.score_quality import value_counts
from haulsight.models.score_models import select_fully_scored
from haulsight.operators.ordered import with_window_columns
from haulsight.operators.reshape import first_per_group
from haulsight.plans.analytical import read_analytical
from haulsight.session import materialise, materialise_with_metrics, temporary_steps
from haulsight.sources.tables import create_local_dataframe

ROOT = "T"
MAX_DEPTH = 3
MIN_CHILD_PERCENT = 1
GAIN_TIE_TOLERANCE = 1e-12
COUNT_COLUMNS = ("row_count", "incident_rows")


def path_column(splits: Mapping[str, Row], path: str = ROOT) -> Column:
    """Return a column with the path of each row's leaf node under the current `splits`."""
    if path not in splits:
        return F.lit(path)
    goes_left = F.col(splits[path].risk_column) <= splits[path].score
    left, right = (path_column(splits, path + side) for side in "LR")
    return F.when(goes_left, left).otherwise(right)


def find_best_splits(df: DataFrame, min_child_rows: int) -> list[Row]:
    """Return the valid split that most reduces Gini impurity for each `path`, if there is one."""
    counts = value_counts(df, "path")
    candidates = materialise(
        with_window_columns(
            counts, ["path", "risk_column"], ["score"], sums=COUNT_COLUMNS
        )
        .selectExpr(
            "path",
            "risk_column",
            "score",
            "row_count_so_far as left_rows",
            "incident_rows_so_far as left_hits",
            "row_count_total - left_rows as right_rows",
            "incident_rows_total - left_hits as right_hits",
            "2 * (left_rows / row_count_total) * (right_rows / row_count_total)"
            " * pow(left_hits / left_rows - try_divide(right_hits, right_rows), 2) as gain",
        )
        .filter(f"least(left_rows, right_rows) >= {min_child_rows}")
    )
    # Safe to broadcast: there is only one row per node at this level.
    best_per_node = candidates.groupBy("path").agg(F.expr("max(gain) as best"))
    tied_splits = candidates.join(F.broadcast(best_per_node), "path").filter(
        f"best > {GAIN_TIE_TOLERANCE} and gain >= best - {GAIN_TIE_TOLERANCE}"
    )
    return first_per_group(tied_splits, ["path"], ["risk_column", "score"]).collect()


def grow_tree(df: DataFrame, depth: int = MAX_DEPTH) -> DataFrame:
    """Fit the tree and return one row per node. Rows at or below a threshold go to the L child."""
    with temporary_steps(df.sparkSession):
        training_df, row_count, incident_count = materialise_with_metrics(
            select_fully_scored(df), F.count("*"), F.expr("count_if(had_incident = 1)")
        )
        nodes = {ROOT: (row_count, incident_count)}
        min_child_rows = max(1, -(-row_count * MIN_CHILD_PERCENT // 100))
        splits: dict[str, Row] = {}
        for level in range(depth):
            routed = training_df.withColumn("path", path_column(splits))
            for split in find_best_splits(
                routed.filter(f"length(path) > {level}"), min_child_rows
            ):
                splits[split.path] = split
                nodes[split.path + "L"] = (split.left_rows, split.left_hits)
                nodes[split.path + "R"] = (split.right_rows, split.right_hits)
    leaf = Row(risk_column=None, score=None)
    return create_local_dataframe(
        df.sparkSession,
        [
            (
                path,
                splits.get(path, leaf).risk_column,
                splits.get(path, leaf).score,
                *counts,
            )
            for path, counts in sorted(nodes.items())
        ],
        "path string, split_column string, threshold double,"
        " row_count bigint, incident_rows bigint",
    )


def risk_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a few interpretable score thresholds that split trips by incident rate."""
    return grow_tree(read_analytical(spark, data_dir))
