"""Check that replacing tables, individually or as one version, never disrupts readers."""

from datetime import date
from unittest import mock

import pyarrow.parquet as pq
import pytest

from haulsight.analytics.dashboard import summary_stats
from haulsight.jobs import JOBS
from haulsight.maintenance.compaction import compact, sizes_by_folder
from haulsight.sources.files import SharedPath
from haulsight.sources.revisions import RevisableTable
from haulsight.sources.warehouse import Warehouse
from haulsight.streaming.trips import get_landed_table, landed_trips
from tests.support import (
    SimulatedCrash,
    assert_same_table,
    to_multiset,
    list_data_files,
    frame,
    run_reference_query,
)


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_crash_during_swap_leaves_old_or_new_table(spark, warehouse, moves):
    warehouse.replace("numbers", spark.range(3))
    original_move = SharedPath.move_to
    remaining_moves = iter(range(moves))

    def move_or_crash(path, target):
        if next(remaining_moves, None) is None:
            raise SimulatedCrash
        original_move(path, target)

    with mock.patch.object(SharedPath, "move_to", move_or_crash), pytest.raises(
        SimulatedCrash
    ):
        warehouse.replace("numbers", spark.range(5))
    assert warehouse.read("numbers").count() == (5 if moves == 2 else 3)
    assert warehouse.replace("numbers", spark.range(7)).count() == 7


def test_scratch_run_does_not_overwrite_catalog_table(spark, warehouse):
    warehouse.publish("numbers", spark.range(3))
    Warehouse(spark).publish("numbers", spark.range(5))
    assert spark.table("numbers").count() == 3
    assert spark.table("haulsight_scratch.numbers").count() == 5


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_compaction_preserves_landed_rows_and_stream_state(
    spark, warehouse, request, folder
):
    data_dir = request.getfixturevalue(folder)
    periods = JOBS["compact_landed_trips"](spark, data_dir, warehouse.root).collect()
    expected = run_reference_query(data_dir, "stream_land_trips")
    assert_same_table(landed_trips(warehouse).toArrow(), expected)
    monthly_counts = to_multiset(
        f"{day:%Y-%m}" if day else "undated"
        for day in expected["trip_date"].to_pylist()
    )
    assert {row.period: row.row_count for row in periods} == monthly_counts
    assert all(row.files_after == 1 <= row.files_before for row in periods)
    assert max((row.files_before for row in periods), default=4) == 4
    assert compact(get_landed_table(warehouse)) == set()


def test_compaction_recovers_from_crash_and_skips_already_compact_partitions(
    spark, warehouse
):
    table = RevisableTable(warehouse, "t", ["year"])
    table.append(spark.range(1).selectExpr("id", "2024 as year"))
    for batch_id in (0, 1, 2, 3, 4, 5, 6, 6):
        table.append(
            spark.range(1000).selectExpr(f"xxhash64(id, {batch_id}) id", "2025 year"),
            batch_id,
        )
    rows_before = to_multiset(table.read())
    untouched_files = list_data_files(warehouse.path("t/year=2024"))
    assert rows_before.total() == 7001
    with mock.patch.object(
        RevisableTable, "_publish", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        compact(table, 40_000)
    compact(table, 40_000)
    assert to_multiset(table.read()) == rows_before
    assert len(sizes_by_folder(table)["year=2025"]) == 2
    assert list_data_files(warehouse.path("t/year=2024")) == untouched_files
