"""Edge cases with very large, wide or malformed inputs. The corrupted files are synthetic."""

from datetime import date, datetime, timedelta
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from haulsight.analytics import dashboard, uncertainty
from haulsight.functions import exact_sums
from haulsight.functions.scores import RISK_COLUMNS
from haulsight.jobs import JOBS
from haulsight.models import rates
from haulsight.models.score_models import select_stepwise
from haulsight.sources.csv_load import load_files
from haulsight.sources.tables import create_local_dataframe
from tests.support import (
    INFINITY,
    to_local_path,
    collect_tuples,
    write_files,
    write_tables,
)


def make_message(number, **values):
    return {"message_id": number, "recorded_at": datetime(2026, 1, number), **values}


@pytest.mark.parametrize("scale", [1, 10**8, 10**12])
def test_forecast_preserves_weekly_seasonality_at_any_scale(scale):
    days = (rates.FORECAST_START - timedelta(days_ago) for days_ago in range(1, 701))
    history = {day: scale * (40 if day.weekday() > 4 else 120) for day in days}
    forecast = np.array(rates._forecast_fleet(history, rates.FORECAST_START, 7)) / scale
    assert forecast == pytest.approx([120] * 5 + [40] * 2, rel=0.01)


def test_forecast_raises_when_fit_does_not_converge():
    with mock.patch.object(rates, "MAX_NEWTON_STEPS", 1), pytest.raises(
        ArithmeticError
    ):
        rates._forecast_fleet({date(2025, 11, 3): 9}, rates.FORECAST_START, 7)


def test_heatmap_pivot_has_one_column_per_road_type(spark):
    df = spark.range(1001).selectExpr(
        "'Night' as time_of_day",
        "lpad(string(id), 4, '0') road_type",
        "int(id = 1000) had_incident",
    )
    pivoted_df = dashboard.pivot_heatmap(dashboard.build_heatmap_cells(df))
    assert collect_tuples(pivoted_df) == [(1, "Night", *[0] * 1000, 1)]


@pytest.fixture(scope="module")
def distant_scores():
    """Return scores with route risk near 1e9, and fatigue at 1e9 where route risk is missing."""
    rng = np.random.default_rng(0)
    outcome = rng.integers(2, size=2000)
    columns = {name: rng.normal(5, 2, 2000) for name in RISK_COLUMNS}
    columns["risk_route"] = 1e9 + 4 * outcome + rng.normal(0, 2, 2000)
    columns["risk_route"][::4], columns["risk_fatigue"][::4] = np.nan, 1e9
    columns["risk_cargo"] = np.full(2000, 0.1)
    return pa.table({"trip_id": np.arange(2000), "had_incident": outcome, **columns})


def test_bucketing_of_duplicates_is_independent_of_task_count(spark, distant_scores):
    df = spark.createDataFrame(distant_scores.take([*range(100), *[1] * 1500]))
    expected = uncertainty._compute_bucket_sums(df)
    with mock.patch.object(uncertainty, "COPIES_PER_RUN", 64):
        assert np.array_equal(
            uncertainty._compute_bucket_sums(df)[..., :2], expected[..., :2]
        )


def test_exact_sum_supports_retracting_any_term(spark):
    retracted = [1e20, -1.7e308, 5e-324, 99_999_999.99, INFINITY, -INFINITY, 0.0, None]
    terms = [
        (1284.56, 1),
        (100.0, 1),
        *((value, sign) for value in retracted for sign in (1, -1)),
    ]
    split_df = create_local_dataframe(spark, terms, "x double, sign int").selectExpr(
        *exact_sums.split_sql("x", "sign")
    )
    sums_df = split_df.groupBy("magnitude").sum("digits").toDF("magnitude", "digits")
    assert sums_df.selectExpr(exact_sums.TOTAL_SQL).first()[0] == 1384.56


def test_totals_recover_after_extreme_cost_is_corrected(spark, tmp_path):
    def make_incident(incident_id, cost):
        defaults = {"incident_type": "Collision", "severity": "Low"}
        return {
            "incident_id": incident_id,
            "trip_id": 1,
            "damage_cost_usd": cost,
            **defaults,
        }

    incidents = [
        make_incident(1, 1284.56),
        make_incident(2, 1e20),
        make_incident(2, INFINITY),
        make_incident(2, 100.0),
    ]
    data_dir = write_tables(
        tmp_path,
        trips=[{"trip_id": 1}],
        environment=[{"trip_id": 1, "weather_condition": "Clear"}],
        incidents=incidents[:2],
        incident_feed=[
            make_message(message_id, **values)
            for message_id, values in enumerate(incidents, 1)
        ],
    )
    assert collect_tuples(JOBS["stream_incident_totals"](spark, data_dir)) == [
        ("Low", 2, 0, 1384.56)
    ]
    assert collect_tuples(JOBS["maintain_weather_summary"](spark, data_dir)) == [
        ("Clear", 2, 2, 2, 692.28)
    ]


def test_unreadable_table_fails_only_its_own_checks(spark, warehouse, tmp_path):
    data_dir = write_tables(tmp_path / "data", trips=[{"trip_id": 1}] * 2)
    # A corrupt first file fails when the table is opened; a later one fails only during the scan.
    write_files(
        to_local_path(data_dir),
        {
            "vehicles.parquet/0.parquet": "x" * 99,
            "incidents.parquet/9.parquet": "x" * 99,
        },
    )
    JOBS["validate_sources"](spark, data_dir, warehouse.root)
    report = {
        row.check: row[1:] for row in warehouse.read("validation_report").collect()
    }
    for check, (status, detail) in report.items():
        uses_corrupt_table = "stg_vehicles" in check or "stg_incidents" in check
        assert (status == "FAIL" and "cannot be read" in detail) == uses_corrupt_table
    assert report["stg_trips: duplicate trip_ids"] == ("FAIL", "1 duplicates")
    assert report["stg_drivers: no nulls"] == ("PASS", "")


def test_headerless_files_share_positional_columns(spark, tmp_path):
    raw_dir = write_files(
        tmp_path, {f"{n}/drivers.csv": f"{n},{n + 30}\n1,2\n" for n in range(12)}
    )
    records_df = load_files(
        spark, [f"{raw_dir}/{n}/drivers.csv" for n in range(12)]
    ).records("drivers")
    assert records_df.columns[7:] == ["field_0", "field_1"]
