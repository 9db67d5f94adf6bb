"""Tests that larger inputs increase task count rather than task size, even with few cores."""

from datetime import date, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F
from haulsight.sources import small_tasks
from tests.support import settings, write_tables

NUM_TRIPS = 12_000
# Without further tuning, these settings produce one task per file and one per shuffle.
SINGLE_CORE_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}
GROUPING_JOBS = [
    "orphan_keys",
    "incident_rate_spikes",
    "driver_rolling_exposure",
    "column_profile",
    "rate_by_consecutive_days",
]


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    trip_ids = range(NUM_TRIPS)
    start_date = date(2025, 1, 1)
    trips = [
        (
            n,
            n % 401,
            n % 53,
            start_date + timedelta(n // 120),
            "Night",
            9.0,
            n % 97,
            1.0,
            n % 5 == 0,
        )
        for n in trip_ids
    ]
    return write_tables(
        tmp_path_factory.mktemp("fleet"),
        trips=[*trips, *trips[:9], {}],
        drivers=[{"driver_id": n, "region": "North"} for n in range(400)],
        vehicles=[{"vehicle_id": n} for n in range(50)],
        environment=[{"trip_id": n + 5} for n in trip_ids],
        incidents=[
            (n, n, "Collision", "Low", False, 1.0 * n)
            for n in trip_ids
            if n % 3 == 0 or n // 120 == 50
        ],
    )


@pytest.fixture
def as_if_many_rows(spark):
    with settings(spark, SINGLE_CORE_CONF), mock.patch.object(
        small_tasks, "TASK_BYTES", 4 * 1024
    ):
        yield


def get_max_partition_fraction(df):
    row_counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


def test_shuffles_are_partitioned_by_size_without_changing_session_conf(
    spark, fleet_dir, as_if_many_rows
):
    original_conf = spark.conf.getAll
    trips_df = small_tasks.read_in_small_tasks(spark, fleet_dir)["trips"]
    assert get_max_partition_fraction(trips_df.select("trip_id").distinct()) < 1 / 3
    assert spark.conf.getAll == original_conf


def test_user_conf_for_smaller_tasks_is_preserved(spark, fleet_dir):
    user_conf = {
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.shuffle.partitions": "999",
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark, user_conf):
        session = small_tasks.read_in_small_tasks(spark, fleet_dir)[
            "trips"
        ].sparkSession
    assert {key: session.conf.get(key) for key in user_conf} == user_conf
