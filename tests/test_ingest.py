"""Tests for CSV ingestion. The files and their malformed lines are synthetic."""

from datetime import date

import pytest
from haulsight.sources.csv_load import load_files
from haulsight.sources.csv_scan import scan_csv
from haulsight.sources.raw_folder import list_deliveries
from tests.support import to_multiset, collect_tuples, settings, write_files


def test_line_numbers_are_preserved_across_splits_and_part_files(
    spark, tmp_path, as_if_large
):
    header = "driver_id,region"
    lines = ["", "", header] + [
        f"{n},x" if n % 7 else f"bad {n},x" for n in range(4, 300)
    ]
    lines[150], lines[200] = header, ""
    part_files = {
        f"1/drivers.csv/part-{n}": "\n".join(lines[n * 150 :][:150]) + "\n"
        for n in (0, 1)
    }
    deliveries = list_deliveries(spark, write_files(tmp_path, part_files))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        load_result = load_files(spark, list(deliveries.files.values()))
    expected_rejects = [(n, f"bad {n},x") for n in range(7, 300, 7)] + [(151, header)]
    assert to_multiset(load_result.rejects().select("line_no", "line")) == to_multiset(
        expected_rejects
    )
    assert load_result.records("drivers").count() == len(lines) - 4 - len(
        expected_rejects
    )


def test_repeated_header_is_kept_if_it_parses_as_record(spark, tmp_path):
    raw_dir = write_files(tmp_path, {"drivers.csv": "region\nNorth\nregion\nregion\n"})
    records_df = load_files(spark, [f"{raw_dir}/drivers.csv"]).records("drivers")
    assert to_multiset(records_df.select("region")) == {("North",): 1, ("region",): 2}


def test_schema_is_inferred_for_unknown_files(spark, tmp_path):
    text = 'card.no,litres,day,full,note,unused\n25.0,1,2024-01-31,True,"a\nb",\nNA,2.5,,0,7,n/a\n'
    df = scan_csv(spark, write_files(tmp_path, {"fuel.csv": text}), multi_line=True)
    expected_types = ["bigint", "double", "date", "boolean", "string", "string"]
    assert [data_type for _, data_type in df.dtypes] == expected_types
    assert collect_tuples(df) == [
        (25, 1.0, date(2024, 1, 31), True, "a\nb", None),
        (None, 2.5, None, False, "7", None),
    ]


def test_explicit_types_override_inference_and_invalid_values_raise(spark, tmp_path):
    path = write_files(tmp_path, {"fuel.csv": "card,day\n007,31/01/2024\n"})
    df = scan_csv(
        spark, path, {"day": "date", "card": "string"}, date_format="dd/MM/yyyy"
    )
    assert collect_tuples(df) == [("007", date(2024, 1, 31))]
    with pytest.raises(
        Exception, match="Column day holds a value that is no date: 31/01/2024"
    ):
        scan_csv(spark, path, {"day": "date"}).collect()
