"""Run each pipeline stage through the CLI and compare against hand-calculated results."""

import csv

import pytest

from haulsight.analytics import dashboard
from haulsight.cli import main
from haulsight.functions.scores import RISK_COLUMNS
from haulsight.jobs import JOBS
from haulsight.plans.validate import summarise_report
from haulsight.sources.warehouse import Warehouse
from tests.five_trips import FILES
from tests.support import to_multiset, to_local_path, collect_tuples, write_files


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    raw_dir = write_files(tmp_path_factory.mktemp("raw"), FILES)
    output_dir = str(tmp_path_factory.mktemp("output"))
    assert main(["ingest", "--raw", raw_dir, "--output", output_dir]) == 0
    for stage in ("validate", "transform", "analyse", "export"):
        assert main([stage, "--output", output_dir]) == 0
    return Warehouse(spark, output_dir)


@pytest.fixture(scope="module")
def rows(built):
    return built.read("risk_analytical")


def read_exported_csv(warehouse, name):
    (path,) = to_local_path(warehouse.path(f"exports/{name}")).glob("*.csv")
    with path.open(newline="") as file:
        return list(csv.reader(file))


def test_risk_scores_match_expected_values(rows):
    assert len(rows.columns) == 42
    assert to_multiset(rows.select("trip_id", "had_incident", *RISK_COLUMNS)) == {
        (1, 1, 8, 10, 9.5, 10, 7.5, 8, 10, 9, 8.5, 9, 8, 9): 2,
        (2, 0, 3, 0, 0, 0, 0, 0, 1, 4, 0, 1, 0, 3): 1,
        (3, 0, 3, 0, 5, 10, 3, 0, 1, 5, 2, 1, 10, 2): 1,
        (4, 0, 6, 7, 2.5, 0, 0, 0, 5, 6, 6, 9, 4, 6): 1,
        (5, 0, 3, None, None, None, None, 0, 5, 5, None, 9, 5, 5): 1,
    }


def test_validation_report_lists_failures_in_order(built):
    report_df = built.read("validation_report")
    assert collect_tuples(summarise_report(report_df)) == [(25, 14, 11, False)]
    assert [
        (row.check, row.detail) for row in report_df.collect() if row.status == "FAIL"
    ] == [
        ("stg_trips.trip_date: null values", "1 nulls found"),
        ("stg_trips.speed_violation: null values", "1 nulls found"),
        ("stg_incidents.incident_type: null values", "1 nulls found"),
        ("stg_incidents: duplicate incident_ids", "1 duplicates"),
        ("stg_vehicles.vehicle_age: range [0, 30]", "1 rows (33.3%)"),
        ("stg_vehicles.mileage: range [0, 500000]", "1 rows (33.3%)"),
        ("stg_trips.duration_min: range [1, 1440]", "1 rows (20.0%)"),
        ("stg_incidents.damage_cost_usd: range [0, 200000]", "1 rows (25.0%)"),
        ("stg_trips.driver_id → stg_drivers", "1 orphan rows"),
        ("stg_trips.vehicle_id → stg_vehicles", "1 orphan rows"),
        ("stg_incidents.trip_id → stg_trips", "1 orphan rows"),
    ]


def test_weather_export_is_one_sorted_file(built):
    assert read_exported_csv(built, "weather_summary")[1:] == [
        ["Stormy", "2", "2", "750.5", "100.0"],
        ["Clear", "2", "0", "300.0", "0.0"],
        ["Hail", "1", "0", "0.0", "0.0"],
    ]


def test_kpi_export_rounds_ties_to_even(built):
    values = [
        float(value) for _, value, _ in read_exported_csv(built, "kpi_summary")[1:]
    ]
    assert values == [6, 2, 33.33, 1501, 750, 1, 1, 60]


def test_ranking_export_is_in_rank_order(built):
    header, *ranking = read_exported_csv(built, "risk_correlations")
    assert header == ["risk_column", "correlation", "risk_label", "rank", "is_top_3"]
    assert ranking[0] == ["risk_cargo", "1.0", "Cargo Compliance", "1", "Top 3"]
    assert [int(row[3]) for row in ranking] == list(range(1, 13))


def test_breakdowns_are_sorted_descending(rows):
    assert collect_tuples(dashboard.compute_weather_incident_rates(rows))[0] == (
        "Stormy",
        1.0,
        2,
        True,
    )
    assert collect_tuples(dashboard.summarise_time_and_road(rows))[0] == (
        "Night",
        "Mountain",
        2,
        2,
        100,
    )
    assert collect_tuples(dashboard.compute_severity_distribution(rows)) == [
        ("High", 1, 50),
        ("Low", 1, 50),
    ]


def test_heatmap_pivots_to_wide_format(rows):
    cells_df = dashboard.build_heatmap_cells(rows)
    pivoted_df = dashboard.pivot_heatmap(cells_df).drop("row_position")
    assert pivoted_df.columns == ["time_of_day", "road_1", "road_2", "road_3", "road_4"]
    assert collect_tuples(pivoted_df) == [
        ("Morning", 0, None, None, None),
        ("Afternoon", None, None, None, 0),
        ("Evening", None, None, 0, None),
        ("Night", None, 1, None, None),
    ]


def test_sql_command_exports_query_result(built):
    query = (
        "select trip_id, speed_violation from stg_trips where trip_id > 3 order by 1"
    )
    assert main(["sql", query, "--name", "late", "--output", built.root]) == 0
    assert read_exported_csv(built, "late") == [
        ["trip_id", "speed_violation"],
        ["4", "1"],
        ["5", ""],
    ]


def test_job_command_runs_on_staging_tables(built):
    assert (
        main(["job", "summary_stats", "--data", built.root, "--output", built.root])
        == 0
    )
    (totals,) = collect_tuples(built.read("summary_stats"))
    assert totals == pytest.approx((6, 2, 100 / 3, 750.5, 1501, 1))


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())
