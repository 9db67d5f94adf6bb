import pytest

from haulsight.analytics.drivers import driver_scorecard
from haulsight.cli import main
from tests.five_trips import FILES
from tests.support import (
    to_local_path,
    collect_tuples,
    write_files,
)

CRASH_POINTS = ("stg_drivers", "ingestion_log", "risk_analytical", "risk_correlations")


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("raw"), FILES)


def test_run_supports_string_ids_and_datetime_format(spark, warehouse, tmp_path):
    files = {
        "trips.csv": "trip_id,driver_id,trip_date\nT1,007,31.01.2024 23:30\nT2,7,\n",
        "drivers.csv": "driver_id,driver_age\n007,20\n",
        "incidents.csv": "incident_id,trip_id,incident_type\nI1,T1,Rollover\n",
    }
    path_args = [
        "--raw",
        write_files(tmp_path / "raw", files),
        "--output",
        warehouse.root,
    ]
    assert (
        main(["run", *path_args, "--text-ids", "--date-format", "dd.MM.yyyy HH:mm"])
        == 0
    )
    columns = ["trip_id", "month", "risk_driver_age", "had_incident"]
    analytical_df = warehouse.read("risk_analytical").select(columns)
    assert sorted(collect_tuples(analytical_df)) == [
        ("T1", 1, 8, 1),
        ("T2", None, 3, 0),
    ]
    ranks_df = driver_scorecard(spark, warehouse.root).select("driver_id", "rate_rank")
    assert sorted(collect_tuples(ranks_df)) == [("007", 1), ("7", 2)]


def test_export_writes_nothing_when_analytical_table_is_missing(warehouse, capsys):
    assert main(["export", "--output", warehouse.root]) == 1
    assert "no finished table risk_analytical" in capsys.readouterr().err
    assert not to_local_path(warehouse.root).exists()
