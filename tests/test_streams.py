"""Tests that streaming output is unaffected by micro-batch boundaries and mid-batch failures."""

import os
import shutil
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from haulsight.cli import main
from haulsight.sources.warehouse import Warehouse
from haulsight.streaming import duty, files, incidents, register, speeding, trips
from tests.five_trips import FILES
from tests.support import (
    make_arrow_table,
    to_local_path,
    collect_tuples,
    run_concurrently,
    crash_once_after,
    write_files,
)

STREAMS = {
    "stream_land_trips": (trips.LANDING_STREAM, trips.landed_trips),
    "stream_quality_monitor": (trips.QUALITY_MONITOR_STREAM, trips.daily_faults),
    "stream_score_trips": (trips.SCORING_STREAM, trips.scored_messages),
    "stream_factor_ranking": (trips.LIVE_RANKING_STREAM, trips.live_ranking),
    "stream_speeding_windows": (speeding.WINDOWS_STREAM, speeding.speeding_windows),
    "stream_speeding_alerts": (speeding.ALERTS_STREAM, speeding.speeding_alerts),
    "stream_match_incidents": (incidents.MATCHING_STREAM, incidents.matched_reports),
    "stream_incident_totals": (
        incidents.SEVERITY_TOTALS_STREAM,
        incidents.severity_totals,
    ),
    "stream_driver_sessions": (duty.SESSIONS_STREAM, duty.duty_sessions),
    "stream_current_drivers": (
        register.CURRENT_DRIVERS_STREAM,
        register.current_register,
    ),
}
SUNDAY_NOON = datetime(2026, 1, 4, 12)


@pytest.fixture(scope="module")
def with_last_batch_twice(spark, awkward_dir):
    """Compute each stream's output after three loads and a retry of the uncommitted last batch."""

    def run_with_batch_retry(stream_name):
        stream, read_output = STREAMS[stream_name]
        warehouse = stream.replay(Warehouse(spark), awkward_dir, loads=3)
        (commit_file,) = to_local_path(warehouse.root).glob("_progress/*/commits/2")
        commit_file.unlink()
        commit_file.with_name(".2.crc").unlink(missing_ok=True)
        stream.replay(warehouse, awkward_dir, loads=3)
        assert commit_file.exists()
        return read_output(warehouse).toArrow()

    return run_concurrently(spark, run_with_batch_retry, STREAMS)


@pytest.fixture
def deliver(warehouse, tmp_path, empty_dir):
    """Return a function that sends one driver's speeding reports to a stream and runs it.

    Each report is a tuple of (offset in hours from SUNDAY_NOON, trip ID).
    """
    inbox = tmp_path / "inbox" / "trip_feed"
    inbox.mkdir(parents=True)

    def make_report(offset_hours, trip_id):
        event_time = SUNDAY_NOON + timedelta(hours=offset_hours)
        return (
            offset_hours,
            event_time,
            trip_id,
            1,
            1,
            event_time.date(),
            None,
            None,
            None,
            None,
            True,
        )

    def send_reports(stream_name, *reports):
        table = make_arrow_table(
            "trip_feed", [make_report(*values) for values in reports]
        )
        path = inbox / f"{len(list(inbox.iterdir()))}.parquet"
        pq.write_table(table, path)
        if path.stem != "0":
            # Backdate the mtime: late-arriving files are written long before they reach the inbox.
            os.utime(path, (1e9, 1e9))
        path_args = [
            "--inbox",
            str(inbox.parent),
            "--data",
            empty_dir,
            "--output",
            warehouse.root,
        ]
        assert main(["follow", stream_name, *path_args]) == 0

    return send_reports


def test_late_report_merges_two_stored_sessions(warehouse, deliver):
    def collect_sessions():
        sessions_df = duty.duty_sessions(warehouse).orderBy("first_report")
        return collect_tuples(
            sessions_df.selectExpr("date(last_report)", "messages", "trip_count")
        )

    deliver("driver_sessions", (0, 1), (0, 1), (16, 1))
    assert collect_sessions() == [(date(2026, 1, 4), 1, 1), (date(2026, 1, 5), 1, 1)]
    deliver("driver_sessions", (8, 2), (0, 1))
    assert collect_sessions() == [(date(2026, 1, 5), 3, 2)]
    deliver("driver_sessions", (-8, 2), (15, 3), (25, 1))
    assert collect_sessions() == [(date(2026, 1, 5), 5, 3), (date(2026, 1, 5), 1, 1)]


def test_late_reports_trigger_and_retract_alerts(warehouse, deliver):
    def collect_alerts():
        return collect_tuples(
            speeding.speeding_alerts(warehouse).select("trip_id", "violations_7d")
        )

    deliver("speeding_alerts", (0, 1), (100, 2), (168, 3))
    assert collect_alerts() == []
    deliver("speeding_alerts", (1, 4))
    assert sorted(collect_alerts()) == [(2, 3), (3, 3)]
    deliver("speeding_alerts", (-900, 2))
    assert collect_alerts() == []


def test_files_are_staged_exactly_once_after_crash(spark, warehouse, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw folder", {"1/drivers.csv": FILES["drivers.csv"]}
    )
    crashing_warehouse = Warehouse(
        spark, warehouse.root, crash_once_after("arrival_log")
    )
    with pytest.raises(StreamingQueryException):
        files.watch_raw_folder(crashing_warehouse, raw_dir).catch_up()
    # Add a synthetic delivery with an extra column and an unparseable ID.
    write_files(tmp_path / "upload", {"drivers.csv": "driver_id,note\n1,hello\nx,\n"})
    shutil.move(tmp_path / "upload", f"{raw_dir}/2")
    assert main(["watch", "--raw", raw_dir, "--output", warehouse.root]) == 0
    assert ("drivers", 2, 1, 5, 1, 4) in collect_tuples(
        files.summarise_arrivals(warehouse)
    )
    log_df = warehouse.read("arrival_log").select("log_id", "delivery_id")
    assert sorted(collect_tuples(log_df)) == [(1, 1), (2, 2)]
    extras = warehouse.read("stg_drivers").filter("delivery_id = 2").first().extras
    assert extras == {"note": "hello"}
