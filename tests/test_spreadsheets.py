"""Tests for ingesting spreadsheet CSV exports. All files and corrupt lines are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest

from haulsight.cli import main
from haulsight.jobs import JOBS
from haulsight.plans.spreadsheets import SPREADSHEET_NOTATION
from haulsight.sources.csv_load import load_files
from haulsight.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    query_duckdb,
    collect_tuples,
    run_concurrently,
    settings,
    write_files,
    write_tables,
)

FILES = {
    (1, "trips.csv"): (
        "\ufefftrip_id,driver_id,trip_date,risk_traffic,note,risk_speed,Trip_Id,,Unit No.\r\n"
        '1,7,3/4/2025 6:05,2,"two\r\n\r\nlines",9,x,y,-0.0\r\n'
        "\r\n"
        "2,7,13/4/2025T23:59:59,2.5,NA,9,x,y,0.5\r\n"
        "3,8,2025-04-01,,,,,,0.0\r\n"
        "4,8,,\r\n"
        "oops,8,1/13/2025,text\r\n"
    ),
    (
        1,
        "drivers.csv",
    ): "driver_id,note,unused,hired_on,note\n7,1,,2020-02-29,z\n7,true,,,z\n",
    (1, "environment.csv"): (
        "trip_id,weather_condition,road_type,visibility_score,road_condition\n"
        '1,Clear,Küste,5,"Wet\n2,Rainy,Urban,1,""Dry""\n"\n'
    ),
    (
        2,
        "trips.csv",
    ): "trip_id,trip_date\n5,3/4/2025\n6,2/30/2025\n7,1/1/0000\n8,1/1/2025 24:00\n",
    (2, "drivers.csv"): 'driver_id,region,lost\n1,North\n2,"cut off\n',
    (2, "vehicles.csv"): 'vehicle_id,vehicle_type\n1,40" deck\n2,20" deck\n',
    (3, "trips.csv"): "trip_id,trip_date\n9,soon\n",
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory, small_dir, empty_dir):
    """Return a future per case with the job's rows and warehouse (rows only for "dates")."""
    lines = [
        (*file_key, line_no, line)
        for file_key, text in FILES.items()
        for line_no, line in enumerate(text.split("\n")[:-1], start=1)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("spreadsheets"), spreadsheet_lines=lines
    )
    cases = {
        "staged twice": ("ingest_spreadsheet_exports", data_dir, data_dir),
        "sample": ("ingest_spreadsheet_exports", small_dir),
        "extras": ("carry_extra_columns", data_dir),
        "no extras": ("carry_extra_columns", empty_dir),
    }

    def run_case(case):
        if case == "dates":
            return collect_tuples(JOBS["infer_trip_dates"](spark, data_dir))
        (job_name, *input_dirs), warehouse = cases[case], Warehouse(spark)
        return [
            collect_tuples(JOBS[job_name](spark, input_dir, warehouse.root))
            for input_dir in input_dirs
        ][-1], warehouse

    return run_concurrently(spark, run_case, [*cases, "dates"])


def test_each_file_is_loaded_skipped_or_failed_as_a_whole(outcomes):
    rows, warehouse = outcomes["staged twice"].result()
    assert len(rows) == 15
    assert {row[2:] for row in rows if row[2] == "SKIPPED"} == {("SKIPPED", 0, 0, 0, 0)}
    assert sorted(row for row in rows if row[2] != "SKIPPED") == [
        (1, "drivers", "WARNING", 2, 0, 0, 0),
        (1, "environment", "SUCCESS", 1, 0, 36, 2),
        (1, "trips", "WARNING", 4, 1, 0, 0),
        (2, "drivers", "FAILED", 0, 0, 0, 0),
        (2, "trips", "WARNING", 4, 0, 0, 0),
        (2, "vehicles", "FAILED", 0, 0, 0, 0),
        (3, "trips", "WARNING", 1, 0, 0, 0),
    ]
    assert warehouse.read("ingestion_log").count() == 30
    assert (
        warehouse.read("stg_trips").filter("trip_id = 1").first().note
        == "two\r\n\r\nlines"
    )
    assert to_multiset(
        warehouse.read("csv_quarantine").select("file_name", "line_no", "reason")
    ) == to_multiset(
        [("trips.csv", 9, "unreadable_value")]
        + [
            (file_name, line_no, "broken_file")
            for file_name in ("drivers.csv", "vehicles.csv")
            for line_no in (1, 2, 3)
        ]
    )


def test_sample_record_counts_match_stdlib_csv_reader(outcomes, small_dir):
    files = query_duckdb(
        small_dir,
        "select delivery_id, file_name, string_agg(line || chr(10), '' order by line_no) as text"
        " from spreadsheet_lines group by all",
    )
    text_by_file = {
        (file["delivery_id"], file["file_name"]): file["text"]
        for file in files.to_pylist()
    }
    loaded_files = [
        row
        for row in outcomes["sample"].result()[0]
        if row[2] in ("SUCCESS", "WARNING")
    ]
    assert loaded_files
    for delivery_id, source, _, accepted_count, rejected_count, *_ in loaded_files:
        text = text_by_file[delivery_id, f"{source}.csv"].removeprefix("\ufeff")
        assert (
            accepted_count + rejected_count
            == sum(map(bool, csv.reader(io.StringIO(text, newline="")))) - 1
        )


def test_dates_are_parsed_only_with_format_inferred_per_file(outcomes):
    assert sorted(row[1:] for row in outcomes["dates"].result()) == [
        (1, "3/4/2025 6:05", "d/M/yyyy", "parsed", datetime(2025, 4, 3, 6, 5)),
        (
            2,
            "13/4/2025T23:59:59",
            "d/M/yyyy",
            "parsed",
            datetime(2025, 4, 13, 23, 59, 59),
        ),
        (3, "2025-04-01", "d/M/yyyy", "unreadable", None),
        (4, None, "d/M/yyyy", "missing", None),
        (5, "3/4/2025", "M/d/yyyy", "parsed", datetime(2025, 3, 4)),
        (6, "2/30/2025", "M/d/yyyy", "unreadable", None),
        (7, "1/1/0000", "M/d/yyyy", "unreadable", None),
        (8, "1/1/2025 24:00", "M/d/yyyy", "unreadable", None),
        (9, "soon", None, "unreadable", None),
    ]


def test_multiline_records_stay_intact_across_splits_and_part_files(
    spark, tmp_path, as_if_large
):
    rng, buffer = random.Random(0), io.StringIO()
    fragments = ['"', ",", "\n", "\r\n", "é", "7,x", "long " * 9]
    records = [(n, "." + "".join(rng.choices(fragments, k=n % 12))) for n in range(150)]
    csv.writer(buffer).writerows([("driver_id", "region"), *records])
    lines = buffer.getvalue().split("\n")[:-1]
    part_files = {
        f"drivers.csv/{n:03}": "\n".join(lines[n : n + 90]) + "\n"
        for n in range(0, len(lines), 90)
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        load_result = load_files(
            spark,
            [f"{write_files(tmp_path, part_files)}/drivers.csv"],
            SPREADSHEET_NOTATION,
        )
    assert to_multiset(
        load_result.records("drivers").select("driver_id", "region")
    ) == to_multiset(records)


def test_multi_line_flag_allows_newlines_in_quoted_fields(warehouse, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw", {"environment.csv": 'trip_id,road_condition\n1,"Wet\nDry"\n'}
    )
    command = ["ingest", "--raw", raw_dir, "--output", warehouse.root]
    assert main(command) == 0
    assert warehouse.read("csv_quarantine").count() == 2
    assert main([*command, "--multi-line"]) == 0
    assert collect_tuples(
        warehouse.read("stg_environment").select("road_condition")
    ) == [("Wet\nDry",)]
