"""A random forest of incident risk, with each prediction attributed to the twelve risk factors.

Each split on a trip's decision path changes the expected risk, and that change is attributed to
the split feature. The contributions sum exactly to the prediction minus the base risk. They
depend only on the leaf reached, so they are precomputed per leaf and then looked up.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.analytics.ranking import TOP_FACTORS
from haulsight.functions.scores import RISK_COLUMNS
from haulsight.models.features import (
    SCORE_FEATURES,
    fit_and_store,
    model_path,
    trip_examples,
    with_features,
)
from haulsight.session import materialise, temporary_steps
from haulsight.sources.small_tasks import read_in_small_tasks
from haulsight.sources.tables import Sources
from haulsight.sources.warehouse import Warehouse

MODEL_NAME = "incident_forest"
NUM_TREES = 16
MAX_DEPTH = 6


def _leaf_contributions(warehouse: Warehouse) -> tuple[float, np.ndarray]:
    """Return the saved forest's base risk and its contributions by tree, leaf and feature."""
    saved = warehouse.spark.read.parquet(
        f"{model_path(warehouse, MODEL_NAME)}/stages/*/data"
    )
    contributions = np.zeros((NUM_TREES, 2**MAX_DEPTH, len(RISK_COLUMNS)))
    base_risk = 0.0
    nodes = {
        (tree, node.id): node
        for tree, node in saved.select("treeID", "nodeData").collect()
    }
    for tree in range(NUM_TREES):
        base_risk += nodes[tree, 0].prediction / NUM_TREES
        # Spark numbers a tree's leaves from left to right.
        leaf_id = 0
        stack = [(nodes[tree, 0], np.zeros(len(RISK_COLUMNS)))]
        while stack:
            node, path_sums = stack.pop()
            if node.leftChild < 0:
                contributions[tree, leaf_id] = path_sums / NUM_TREES
                leaf_id += 1
                continue
            for child in (nodes[tree, node.rightChild], nodes[tree, node.leftChild]):
                child_sums = path_sums.copy()
                child_sums[node.split.featureIndex] += (
                    child.prediction - node.prediction
                )
                stack.append((child, child_sums))
    return base_risk, contributions


def explain_trips(warehouse: Warehouse, sources: Sources) -> DataFrame:
    """Fit and save the forest; return each trip's `predicted_risk` and feature contributions.

    If there are no training trips, no model is fitted and all columns except `trip_id` are null.
    """
    extra_cols = ("trip_id", "had_incident", "is_training")
    examples = materialise(
        with_features(trip_examples(sources), SCORE_FEATURES, *extra_cols)
    )
    forest = RandomForestRegressor(
        labelCol="had_incident",
        leafCol="leaves",
        numTrees=NUM_TREES,
        maxDepth=MAX_DEPTH,
        minInstancesPerNode=50,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    assembler = VectorAssembler(inputCols=list(RISK_COLUMNS), outputCol="features")
    model = fit_and_store(
        warehouse, MODEL_NAME, examples.filter("is_training"), assembler, forest
    )
    if model is None:
        null_cols = ("predicted_risk", "base_risk", *RISK_COLUMNS)
        return examples.selectExpr(
            "trip_id", *(f"double(null) as {name}" for name in null_cols)
        )
    base_risk, contributions = _leaf_contributions(warehouse)

    @F.arrow_udf("array<double>")
    def sum_contributions(leaves: pa.Array) -> pa.Array:
        leaf_ids = (
            leaves.flatten().to_numpy().astype(int).reshape(-1, len(contributions))
        )
        sums = sum(
            by_leaf[leaf_ids[:, tree]] for tree, by_leaf in enumerate(contributions)
        )
        return pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, sums.shape[1]), sums.ravel()
        )

    return (
        model.transform(examples)
        .withColumn("credits", sum_contributions(vector_to_array("leaves")))
        .selectExpr(
            "trip_id",
            "prediction as predicted_risk",
            f"{base_risk}d as base_risk",
            *(f"credits[{i}] as {score}" for i, score in enumerate(RISK_COLUMNS)),
        )
    )


def global_feature_importance(explanations: DataFrame) -> DataFrame:
    """Return a single row with each factor's mean absolute contribution to the predicted risk."""
    return explanations.selectExpr(
        "avg(predicted_risk) as predicted_risk",
        "max(base_risk) as base_risk",
        *(f"avg(abs({score})) as {score}" for score in RISK_COLUMNS),
    )


def with_top_factors(explanations: DataFrame) -> DataFrame:
    """Add `top_factors`: up to three factors with a positive contribution, largest first."""
    structs = ", ".join(f"struct({s} as credit, '{s}' as factor)" for s in RISK_COLUMNS)
    num_positive = " + ".join(f"int({score} > 0)" for score in RISK_COLUMNS)
    top = f"slice(sort_array(array({structs}), false).factor, 1, least({TOP_FACTORS}, {num_positive}))"
    return explanations.selectExpr("*", f"array_join({top}, ',') as top_factors")


def explain_incident_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the incident model's global feature importance and per-trip explanations.

    The row with `scope` 'overall' holds mean absolute contributions; 'trip' rows hold signed ones.
    """
    warehouse = Warehouse(spark, output_dir)
    sources = read_in_small_tasks(spark, data_dir)
    with temporary_steps(spark):
        explanations = with_top_factors(explain_trips(warehouse, sources))
        trips = warehouse.replace("trip_explanations", explanations)
    overall = warehouse.replace(
        "factor_importance", with_top_factors(global_feature_importance(trips))
    )
    return overall.selectExpr("'overall' as scope", "null as trip_id", "*").unionByName(
        trips.selectExpr("'trip' as scope", "*")
    )
