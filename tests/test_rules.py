from haulsight.operators.rules import InRange, NotNull, ForeignKey, Unique
from haulsight.plans.validate import check_sources, validate_sources
from haulsight.quality.cleaning import quarantine_trips
from haulsight.quality.repair import repair_sources
from haulsight.quality.violations import check_rules, range_violations
from haulsight.schemas import SOURCE_COLUMNS
from haulsight.sources.tables import read_table, create_local_dataframe
from tests.support import INFINITY, NAN, to_multiset, frame, collect_tuples


def run_source_checks(spark, **tables):
    sources = {name: frame(spark, name, rows) for name, rows in tables.items()}
    return {
        row.check: (row.status, row.detail) for row in check_sources(sources).collect()
    }


def test_rules_run_on_any_table_and_invalid_rules_fail_in_isolation(spark):
    cards = [("a", 1.0), ("a", NAN), (None, INFINITY), ("b", None), ("c", 10.0)]
    tables = {
        "cards": create_local_dataframe(
            spark, cards, "`card id` string, litres double"
        ),
        "issued": create_local_dataframe(
            spark, [("a", 1), ("a", 1), (None, 2)], "id string, n int"
        ),
    }
    expected = {
        NotNull("cards", "litres"): 2,
        InRange("cards", "litres", 1, 10): 1,
        InRange("cards", "litres", 1, INFINITY): 0,
        Unique("cards", "card id"): 2,
        ForeignKey("cards", "card id", "issued", "id"): 3,
        ForeignKey("issued", "id", "issued", "id"): 1,
        ForeignKey("issued", "n", "cards", "litres"): 1,
        InRange("cards", "card id", 0, 1): None,
        InRange("cards", "litres", "low", 1): None,
        ForeignKey("cards", "card id", "issued", "n"): None,
        NotNull("cards", "price"): None,
        Unique("trailers", "id"): None,
    }
    results = check_rules(tables, list(expected)).collect()
    assert [row.violations for row in results] == list(expected.values())
    assert all((row.status == "PASS") == (row.violations == 0) for row in results)
    assert all(bool(row.error) == (row.violations is None) for row in results)


def test_report_formats_large_counts_and_detects_null_in_last_row(spark):
    ages = [99] * 1250 + [30] * 18749 + [None]
    tables = dict.fromkeys(SOURCE_COLUMNS, [])
    tables |= {"drivers": [{"driver_id": 1, "driver_age": age} for age in ages]}
    report = run_source_checks(spark, **tables | {"environment": [{}] * 1234})
    assert report["stg_drivers.driver_age: range [16, 80]"] == (
        "FAIL",
        "1,250 rows (6.2%)",
    )
    assert report["stg_drivers.driver_age: null values"] == ("FAIL", "1 nulls found")
    assert report["stg_drivers: duplicate driver_ids"] == ("FAIL", "19999 duplicates")
    assert report["stg_environment.trip_id → stg_trips"] == (
        "FAIL",
        "1,234 orphan rows",
    )
    assert report["stg_trips: no nulls"] == ("PASS", "")


def test_missing_table_or_column_fails_only_its_own_checks(spark, tmp_path):
    for source in ("trips", "drivers", "environment", "incidents"):
        df = frame(spark, source, []).drop("distance_km")
        df.write.parquet(f"{tmp_path}/{source}.parquet")
    report = validate_sources(spark, str(tmp_path)).collect()
    failures = {check: detail for check, status, detail in report if status == "FAIL"}
    for check in (
        "stg_trips.distance_km: null check",
        "stg_trips.distance_km: range check",
    ):
        assert failures.pop(check) == "Table trips has no column distance_km"
    assert failures["stg_trips → stg_vehicles"] == "Unknown table vehicles"
    assert set(failures) == {row.check for row in report if "stg_vehicles" in row.check}


def test_passed_and_quarantined_trips_reconcile_with_source(
    spark, warehouse, awkward_dir
):
    quarantined_df = quarantine_trips(spark, awkward_dir, warehouse.root).drop(
        "reasons"
    )
    passed_rows = to_multiset(warehouse.read("trips_passed"))
    assert passed_rows
    assert passed_rows + to_multiset(quarantined_df) == to_multiset(
        read_table(spark, awkward_dir, "trips")
    )


def test_repair_sources_is_idempotent(spark, warehouse, awkward_dir):
    repair_sources(spark, awkward_dir, warehouse.root)
    repaired_dir = warehouse.path("repaired")
    assert collect_tuples(range_violations(spark, repaired_dir)) == []
    assert {row.row_count for row in repair_sources(spark, repaired_dir).collect()} == {
        0
    }
