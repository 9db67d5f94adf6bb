"""Check that incremental reads and writes scale with batch size rather than table size."""

from datetime import datetime, timedelta
from itertools import count
from unittest import mock

import pyarrow.parquet as pq
import pytest

from haulsight.maintenance.history import update_history
from haulsight.operators.joins import MAX_ID_RANGES, _id_ranges, repeated_lookups
from haulsight.schemas import IDS_PER_RUN
from haulsight.session import materialise
from haulsight.sources import sorted_copy
from haulsight.sources.sorted_copy import SortedCopy
from haulsight.sources.tables import read_table, create_local_dataframe
from haulsight.streaming import duty, register, speeding
from haulsight.streaming.runner import read_feed
from tests.support import (
    make_arrow_table,
    list_data_files,
    frame,
    get_query_plan,
    collect_tuples,
    write_tables,
)

FIRST_WEDNESDAY = datetime(2025, 1, 1, 12)
DRIVERS = [{"driver_id": n, "fatigue_score": n / 7} for n in range(5000)]


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    data_dir = write_tables(tmp_path / "data", drivers=DRIVERS)
    id_counter = count()
    (inbox := tmp_path / "inbox").mkdir()

    def process_batch(stream, messages):
        rows = [{"message_id": next(id_counter), **values} for values in messages]
        pq.write_table(
            make_arrow_table(stream.feeds[0], rows),
            inbox / f"{next(id_counter)}.parquet",
        )
        stream.prepare(
            warehouse, [read_feed(spark, str(inbox), stream.feeds[0])], data_dir
        ).catch_up()

    return process_batch


def make_speeding_report(driver_id, week):
    event_time = FIRST_WEDNESDAY + timedelta(weeks=week)
    time_fields = {"recorded_at": event_time, "trip_date": event_time.date()}
    return {
        "trip_id": week,
        "driver_id": driver_id,
        "speed_violation": True,
        **time_fields,
    }


@pytest.mark.parametrize(
    ("stream", "table", "weeks"),
    [
        (speeding.ALERTS_STREAM, speeding.VIOLATION_TABLE, {"01-13", "01-20", "05-12"}),
        (duty.SESSIONS_STREAM, duty.SESSION_TABLE, {"01-13", "05-12"}),
    ],
    ids=["alerts", "sessions"],
)
def test_late_message_rewrites_only_affected_week_partitions(
    warehouse, deliver, stream, table, weeks
):
    deliver(stream, [make_speeding_report(1, week) for week in range(20)])
    files_before = list_data_files(warehouse.path(table))
    deliver(
        stream,
        [
            make_speeding_report(2, 2),
            make_speeding_report(1, 2),
            make_speeding_report(1, 19),
        ],
    )
    changed_files = files_before ^ list_data_files(warehouse.path(table))
    assert {path.parent.name for path in changed_files} == {
        f"week=2025-{week}" for week in weeks
    }


def test_current_drivers_table_is_rewritten_only_after_many_updates(warehouse, deliver):
    def make_update(driver_id, day):
        return {
            "driver_id": driver_id,
            "driver_age": day,
            "recorded_at": datetime(2026, 1, day),
        }

    deliver(register.CURRENT_DRIVERS_STREAM, [make_update(1, 5)])
    files_before = list_data_files(warehouse.path(register.CURRENT_DRIVERS_TABLE))
    deliver(register.CURRENT_DRIVERS_STREAM, [make_update(1, 4), make_update(4999, 6)])
    assert files_before < list_data_files(
        warehouse.path(register.CURRENT_DRIVERS_TABLE)
    )
    ages_df = register.current_register(warehouse).select("driver_id", "driver_age")
    assert (ages_df.count(), sorted(collect_tuples(ages_df.dropna()))) == (
        5000,
        [(1, 5), (4999, 6)],
    )
    deliver(
        register.CURRENT_DRIVERS_STREAM,
        [make_update(driver_id, 1) for driver_id in range(5000)],
    )
    assert not files_before & list_data_files(
        warehouse.path(register.CURRENT_DRIVERS_TABLE)
    )
    assert (
        register.current_register(warehouse).selectExpr("sum(driver_age)").first()[0]
        == 5009
    )


def test_history_update_writes_only_changed_periods(spark, warehouse):
    def apply_updates(*messages):
        rows = [
            {"message_id": n, "recorded_at": datetime(2026, 1, day), **values}
            for n, day, values in messages
        ]
        history_df = update_history(warehouse, frame(spark, "driver_updates", rows))
        return sorted(
            collect_tuples(
                history_df.filter("driver_id = 7").selectExpr(
                    "version", "day(valid_to)"
                )
            )
        )

    apply_updates(*((n, 1, values) for n, values in enumerate(DRIVERS)))
    files_before = list_data_files(warehouse.path("driver_history"))
    assert apply_updates((6000, 9, {"driver_id": 7})) == [(1, 9), (2, None)]
    assert apply_updates((6001, 9, DRIVERS[7])) == [(1, None)]
    files_after = list_data_files(warehouse.path("driver_history"))
    assert files_before < files_after
    assert (
        sum(pq.read_metadata(path).num_rows for path in files_after - files_before) == 4
    )


def test_sparse_key_lookup_reads_only_matching_files(
    spark, warehouse, tmp_path, as_if_large
):
    ids = [n * 7 % 1000 * IDS_PER_RUN for n in range(1000)]
    source_df = read_table(
        spark,
        write_tables(tmp_path, environment=[{"trip_id": n} for n in ids]),
        "environment",
    )
    lookup_ids = {n * IDS_PER_RUN for n in range(0, 1000, 25)}
    keys_df = create_local_dataframe(
        spark, [(n,) for n in (*lookup_ids, None, -5)], "trip_id long"
    )
    with mock.patch.object(sorted_copy, "ROWS_PER_FILE", 5):
        scanned_ids = {
            row.trip_id
            for row in SortedCopy(warehouse, "t", source_df, "trip_id")
            .near(keys_df)
            .collect()
        }
    assert lookup_ids <= scanned_ids
    assert len(scanned_ids) <= 5 * len(lookup_ids)
    files_before = list_data_files(warehouse.path("_sorted"))
    assert (
        SortedCopy(warehouse, "t", source_df, "trip_id")
        .near(keys_df.limit(0))
        .isEmpty()
    )
    assert list_data_files(warehouse.path("_sorted")) == files_before


def test_id_ranges_exclude_largest_gaps(spark):
    ids = [n * IDS_PER_RUN for n in (-(10**6), *range(100), 10**6)]
    ranges = _id_ranges(
        create_local_dataframe(spark, [(n,) for n in ids], "k long"), "k"
    )
    assert len(ranges) == MAX_ID_RANGES
    assert all(any(low <= n <= high for low, high in ranges) for n in ids)
    assert sum(high - low for low, high in ranges) < 100 * IDS_PER_RUN


def test_repeated_lookups_do_not_reshuffle_input(spark, as_if_large):
    df = materialise(
        spark.range(300).selectExpr("id as driver_id", "if(id < 100, 0, id) as k")
    )
    with repeated_lookups(df, "k") as join:
        joined_df = join(spark.range(200).selectExpr("id as k", "1 as found"))
        assert get_query_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert joined_df.count() == 200
