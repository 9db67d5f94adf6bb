"""Compare generic operators with naive implementations and check partition balance under skew."""

import random

import pytest
from pyspark.sql import functions as F

from haulsight.operators.components import connected_components
from haulsight.operators.joins import (
    anti_join,
    pruned_semi_join,
    semi_join,
    lookup_join,
    skewed_left_join,
)
from haulsight.operators.ordered import with_window_columns, first_rows
from haulsight.operators.skew import SALTS_PER_PARTITION, find_hot_keys
from haulsight.plans.analytical import build_analytical_rows, join_sources
from haulsight.sources.tables import read_sources, create_local_dataframe
from tests.support import to_multiset, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def keyed(spark, name, size, hot="id % 700"):
    """Build a DataFrame where a third of the rows use the SQL expression `hot` as their key."""
    return spark.range(0, size, 1, 8).selectExpr(
        f"if(id % 3 = 0, {hot}, nullif(id % 700, 1)) as k", f"id as {name}"
    )


def get_max_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(("key", "value"), [("-5", -5), ("null", None)])
def test_hot_key_salt_count_is_proportional_to_frequency(spark, key, value):
    assert find_hot_keys(keyed(spark, "a", 3000, key), "k") == {
        value: 3 * SALTS_PER_PARTITION
    }


@pytest.mark.parametrize("hot", ["5", "-5", "null"])
def test_lookups_with_hot_key_match_builtin_joins(spark, hot):
    df = keyed(spark, "a", 3000, hot)
    lookup_df = spark.range(500).selectExpr("id k", "-id b")
    joined_df = lookup_join(df, lookup_df, "k")
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "k", "left"))
    assert (
        get_max_partition_fraction(joined_df)
        < 1 / 3
        < get_max_partition_fraction(df.join(lookup_df, "k", "left"))
    )
    duplicated_df = lookup_df.union(lookup_df)
    assert to_multiset(semi_join(df, duplicated_df, "k")) == to_multiset(
        df.join(duplicated_df, "k", "left_semi")
    )
    assert to_multiset(anti_join(df, duplicated_df, "k")) == to_multiset(
        df.join(duplicated_df, "k", "left_anti")
    )


@pytest.mark.parametrize(
    "hot", [(5, 7, 8), (5, 5, "null"), ("null", 7, 7), (-1, -1, -1)]
)
def test_skewed_left_join_handles_hot_keys_on_any_side(spark, hot):
    a, b, c = map(keyed, [spark] * 3, "abc", (90, 60, 45), hot)
    assert to_multiset(skewed_left_join(a, [b, c], "k")) == to_multiset(
        a.join(b, "k", "left").join(c, "k", "left")
    )


def test_right_side_hot_key_is_spread_across_partitions(spark):
    left_df = spark.range(700).toDF("k")
    right_df = keyed(spark, "b", 3000, "5")
    assert (
        get_max_partition_fraction(skewed_left_join(left_df, [right_df], "k")) < 1 / 3
    )


def test_trip_with_many_incidents_does_not_skew_drivers_join(spark):
    trips_df = spark.range(700).selectExpr("id as trip_id", "id as driver_id")
    sources = {
        "trips": trips_df,
        "drivers": trips_df.select("driver_id"),
        "incidents": keyed(spark, "incident_id", 6000, "5").withColumnRenamed(
            "k", "trip_id"
        ),
    }
    assert get_max_partition_fraction(join_sources(sources)) < 1 / 3


@pytest.mark.parametrize("wanted", [0, 3, 200])
def test_pruned_semi_join_matches_builtin_for_few_or_many_id_ranges(spark, wanted):
    source_df = spark.range(-300, 300).selectExpr(
        "nullif(id * 700000, 0) as k", "id as a"
    )
    keys_df = spark.range(wanted).selectExpr("nullif((id * 3 - 3) * 700000, 0) as k")
    assert to_multiset(pruned_semi_join(source_df, keys_df, "k")) == to_multiset(
        source_df.join(keys_df, "k", "left_semi")
    )


def test_analytical_rows_support_string_ids(spark, awkward_dir):
    def with_string_ids(df):
        id_columns = [name for name in df.columns if name.endswith("_id")]
        return df.withColumns({name: F.expr(f"'T-' || {name}") for name in id_columns})

    sources = read_sources(spark, awkward_dir)
    result_df = build_analytical_rows(
        {name: with_string_ids(df) for name, df in sources.items()}
    )
    assert to_multiset(result_df) == to_multiset(
        with_string_ids(build_analytical_rows(sources))
    )


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_window_columns_match_builtin_window_functions(spark, keys):
    df = keyed(spark, "at", 3000, "null").selectExpr(
        "*", "at % 5 as n", "nullif(at % 4, 0) as v"
    )
    window_options = {
        "numbered": True,
        "sums": ["n"],
        "previous": ["v"],
        "following": ["v"],
    }
    result_df = with_window_columns(df, keys, ["-at"], **window_options)
    assert get_max_partition_fraction(result_df.filter("position > 0")) < 1 / 5
    partition_clause = "partition by k" if keys else ""
    ordered_window = f"over ({partition_clause} order by at desc)"
    assert to_multiset(result_df) == to_multiset(
        df.selectExpr(
            "*",
            *(
                f"sum({value}) {window}"
                for value in "1n"
                for window in (ordered_window, f"over ({partition_clause})")
            ),
            f"lag(v) {ordered_window}",
            f"lead(v) {ordered_window}",
        )
    )


@pytest.mark.parametrize("count", [1, 20, 2500, 4000])
@pytest.mark.parametrize("hot", ["0", "null"])
def test_first_rows_matches_full_sort(spark, hot, count):
    df = keyed(spark, "a", 3000, hot)
    sorted_rows = sorted(
        collect_tuples(df), key=lambda row: (row[0] is None, row[0] or 0, row[1])
    )
    assert collect_tuples(first_rows(df, count)) == sorted_rows[:count]


def test_connected_components_of_path_star_and_random_graphs(spark):
    randrange = random.Random(0).randrange
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(100, 200)]
    edges += [(randrange(200, 300), randrange(200, 300)) for _ in range(60)]
    expected = {node: node for a, b in edges if a != b for node in (a, b)}
    for _ in expected:
        for a, b in edges:
            if a != b:
                expected[a] = expected[b] = min(expected[a], expected[b])
    labels_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert sorted(collect_tuples(labels_df)) == sorted(expected.items())
