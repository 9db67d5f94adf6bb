"""Check the physical plan properties that the jobs need in order to scale."""

import gzip
import re
from contextlib import nullcontext

import pytest

from haulsight.analytics.dashboard import (
    incident_detail,
    kpi_summary,
    weather_incident_rate,
)
from haulsight.plans.analytical import read_analytical, read_trip_facts
from haulsight.plans.validate import check_sources
from haulsight.quality.deliveries import archived_headers
from haulsight.session import materialise
from haulsight.sources.csv_load import LINE_TYPE_SQL
from haulsight.sources.csv_records import build_layouts, parse_records, read_headers
from haulsight.sources.raw_folder import (
    SPLIT_KEY,
    first_lines,
    scan_lines,
    with_identity,
)
from haulsight.sources.tables import read_sources, read_table
from tests.support import (
    get_query_plan,
    routes_of_large_inputs,
    collect_tuples,
    settings,
    write_files,
    write_tables,
)

# HotSpot does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


def count_operators(df, operator_name):
    return len(
        re.findall(rf"^\(\d+\) {operator_name}\b", get_query_plan(df), re.MULTILINE)
    )


def test_large_tables_are_shuffled_once_and_small_dimensions_are_broadcast(
    spark, small_dir
):
    df = read_analytical(spark, small_dir)
    counts = [
        count_operators(df, name)
        for name in ("Exchange", "SortMergeJoin", "BroadcastHashJoin")
    ]
    assert counts == [3, 2, 2]


def test_large_dimensions_are_not_broadcast(spark, small_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_query_plan(read_analytical(spark, small_dir))


def test_large_dimension_that_only_fans_out_rows_needs_no_shuffle(spark, tmp_path):
    drivers = [{"driver_id": n * 7919} for n in [*range(50_000), 1]]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        df = read_trip_facts(spark, write_tables(tmp_path, drivers=drivers))
        assert count_operators(df, "BroadcastHashJoin") == 2


def test_salted_joins_on_trip_id_share_shuffle(spark, awkward_dir, as_if_large):
    plan = get_query_plan(read_analytical(spark, awkward_dir))
    assert len(re.findall(r"hashpartitioning\(\w*trip_id#\w+, \w*_salt", plan)) == 3


@pytest.mark.parametrize("job", [kpi_summary])
def test_kpi_jobs_scan_each_source_once_and_stay_in_jvm(spark, small_dir, job):
    df = job(spark, small_dir)
    assert count_operators(df, "Scan parquet") == 5
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_query_plan(df))


@pytest.mark.parametrize("routes", [nullcontext, routes_of_large_inputs])
def test_unused_columns_are_pruned(spark, awkward_dir, routes):
    with routes(spark):
        plan = get_query_plan(weather_incident_rate(spark, awkward_dir))
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    columns = set(re.findall(r"(\w+):", " ".join(schemas)))
    assert columns == {
        "trip_id",
        "driver_id",
        "vehicle_id",
        "weather_condition",
        "incident_type",
    }


def test_incident_filter_is_pushed_down(spark, small_dir):
    plan = get_query_plan(incident_detail(spark, small_dir))
    assert re.search(r"PushedFilters: .*IsNotNull\(incident_type\)", plan)


def test_validation_shares_scans_and_avoids_sort_merge_joins(spark, small_dir):
    report_df = check_sources(read_sources(spark, small_dir))
    assert count_operators(report_df, "Scan parquet") == 5 + 8
    assert "SortMergeJoin" not in get_query_plan(report_df)


def test_large_dimension_joins_leave_output_partitioned_by_trip(spark, small_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        df = read_analytical(spark, small_dir)
        assert count_operators(df.distinct(), "Exchange") == count_operators(
            df, "Exchange"
        )


def test_header_detection_avoids_full_scan_and_sort(spark, small_dir, tmp_path):
    # The gzip file is deliberately truncated, so reading it to the end would fail.
    compressed = gzip.compress(
        "\n".join(["", "trip_id", *map(str, range(10**6))]).encode(), 1
    )
    (tmp_path / "trips.csv").mkdir()
    (tmp_path / "trips.csv/part.gz").write_bytes(compressed[:-999])
    assert collect_tuples(
        first_lines(spark, [f"{tmp_path}/trips.csv"]).select("header")
    ) == [("trip_id",)]
    assert "Sort" not in get_query_plan(
        archived_headers(read_table(spark, small_dir, "csv_lines"))
    )


def test_csv_parsing_uses_one_codegen_stage_within_jit_limit(spark, tmp_path):
    paths = [write_files(tmp_path, {"trips.csv": "trip_id,note\n1,x\n"}) + "/trips.csv"]
    layouts_df = materialise(
        build_layouts(read_headers(with_identity(first_lines(spark, paths))))
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        lines_df = scan_lines(spark, paths).join(layouts_df, "file")
        parsed_df = parse_records(lines_df, [*SPLIT_KEY, "row", LINE_TYPE_SQL])
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(parsed_df, "codegen")
        )
    assert "lambda" not in get_query_plan(parsed_df)
    assert len(method_sizes) == 2
    assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT
