from datetime import date, datetime
from unittest import mock

import pytest

from haulsight.maintenance.history import update_history
from haulsight.maintenance.merges import merge_incident_changes, upsert_trips
from haulsight.maintenance.refresh import refresh_changed_months
from haulsight.maintenance.weather_totals import maintain_weather_summary
from haulsight.sources import revisions
from haulsight.sources.revisions import RevisableTable
from haulsight.sources.warehouse import Warehouse, folder_writer
from tests.support import (
    SimulatedCrash,
    frame,
    get_query_plan,
    collect_tuples,
    run_concurrently,
    write_tables,
)

# Each job, with the output columns that depend on the pre-run state rather than the final state.
JOBS = {
    "upsert_trips": (upsert_trips, []),
    "merge_incident_changes": (merge_incident_changes, []),
    "refresh_changed_months": (refresh_changed_months, ["rows_before", "rewritten"]),
    "maintain_weather_summary": (maintain_weather_summary, ["incidents_before"]),
}


def make_message(number, day, **values):
    return {"message_id": number, "recorded_at": datetime(2026, 1, day), **values}


@pytest.fixture(scope="module")
def after_a_stop(spark, awkward_dir):
    warehouse_roots = {name: Warehouse(spark).root for name in JOBS}

    def run_job(name):
        return JOBS[name][0](spark, awkward_dir, warehouse_roots[name]).toArrow()

    with mock.patch.object(RevisableTable, "_publish", side_effect=SimulatedCrash):
        crashed_runs = run_concurrently(spark, run_job, JOBS)
    assert all(
        isinstance(future.exception(), SimulatedCrash)
        for future in crashed_runs.values()
    )
    return run_concurrently(spark, run_job, JOBS)


def test_refresh_does_not_shuffle_unchanged_rows(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        trips=[
            {"trip_id": day, "trip_date": date(2025, 1, day)} for day in range(1, 32)
        ],
        trip_feed=[
            make_message(
                1, 1, trip_id=2, trip_date=date(2025, 1, 3), speed_violation=True
            )
        ],
    )
    plans = []

    def folder_writer_spy(*args, **kwargs):
        writer = folder_writer(*args, **kwargs)
        plans.append(get_query_plan(writer._df, "simple"))
        return writer

    with mock.patch.object(revisions, "folder_writer", folder_writer_spy):
        months_df = refresh_changed_months(spark, data_dir, warehouse.root)
    assert collect_tuples(months_df) == [("2025-01", 31, 31, 0, 1, True)]
    plan_above_anti_join, anti_join_match, _ = plans[0].partition("LeftAnti")
    assert anti_join_match
    assert "Exchange" not in plan_above_anti_join


def test_late_message_splits_existing_validity_period(spark, warehouse):
    def apply_updates(*fatigue_readings):
        updates = [
            make_message(day, day, driver_id=1, fatigue_score=score)
            for day, score in fatigue_readings
        ]
        history_df = update_history(warehouse, frame(spark, "driver_updates", updates))
        periods_df = history_df.selectExpr(
            "version", "day(valid_from)", "day(valid_to)", "fatigue_score"
        )
        return sorted(collect_tuples(periods_df))

    assert apply_updates((1, 2.0), (9, 2.0)) == [(1, 1, None, 2.0)]
    expected_periods = [(1, 1, 5, 2.0), (2, 5, 9, None), (3, 9, None, 2.0)]
    assert apply_updates((5, None)) == expected_periods
    assert apply_updates((5, None), (1, 2.0)) == expected_periods
