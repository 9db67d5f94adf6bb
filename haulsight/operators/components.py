"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.operators.joins import lookup_join
from haulsight.session import materialise, materialise_with_metrics

# Reusing a seed lets a hub adopt its lowest neighbour hash, then absorb its other neighbours.
STEPS_PER_HASH = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with the smallest node id in its `component`.

    Self-loops are ignored. Each step maps every node to a representative, the node with the lowest
    hash among itself and its neighbours, and contracts the graph to those representatives. The
    number of steps is logarithmic even for long chains, the graph never grows, and partial
    aggregation keeps high-degree nodes from causing skew.
    """
    mappings = []
    edges, edge_count = _materialise_simplified_edges(edges)
    while edge_count:
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) as (node, choice)"
        )
        seed = len(mappings) // STEPS_PER_HASH
        representative = F.expr(f"min_by(choice, xxhash64({seed}, choice)) as leader")
        mapping = materialise(candidates.groupBy("node").agg(representative))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping), "b", mapping, keys_like=edges
        )
        edges, edge_count = _materialise_simplified_edges(contracted)
        mappings.append(mapping)

    # Compose the mappings in reverse, smallest first, so the large ones are joined only once.
    labels = (
        mappings.pop() if mappings else edges.selectExpr("a as node", "b as leader")
    )
    for mapping in reversed(mappings):
        labels = materialise(_relabel_nodes(mapping, "leader", labels))
    component_ids = labels.groupBy("leader").agg(F.expr("min(node) as component"))
    return lookup_join(labels, component_ids, "leader", "inner").drop("leader")


def _materialise_simplified_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, and return the materialised edges and their count."""
    normalised = edges.filter("a != b").selectExpr(
        "least(a, b) as a", "greatest(a, b) as b"
    )
    return materialise_with_metrics(normalised.distinct(), F.count("*"))


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in `column` with its representative in `mapping`, if it has one."""
    joined = lookup_join(df, mapping.toDF(column, "_next"), column, keys_like=keys_like)
    return joined.withColumn(column, F.coalesce("_next", column)).drop("_next")
