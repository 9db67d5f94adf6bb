"""Check sketch, sampling and bootstrap estimates against exact results."""

import math

import numpy as np
import pytest

from haulsight.analytics.extracts import approx_active_fleet, dashboard_sample
from haulsight.analytics.uncertainty import SCORE_COLUMNS, bootstrap_correlations
from haulsight.plans.analytical import read_analytical
from haulsight.quality.profile import approx_measure_quantiles
from haulsight.schemas import VALID_RANGES
from tests.support import to_multiset, query_duckdb, routes_of_large_inputs


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts = query_duckdb(
        data_dir,
        """select period, count(*),
            count(distinct trip_id), count(distinct driver_id), count(distinct vehicle_id)
        from (
            select *,
                unnest([strftime(trip_date, '%Y-%m'), strftime(trip_date, '%Y'), 'all']) as period
            from trips
        )
        where period is not null group by period""",
    ).to_pandas()
    estimates = {
        row[0]: row[1:] for row in approx_active_fleet(spark, data_dir).collect()
    }
    assert estimates == {
        period: (
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for period, row_count, *distinct_counts in exact_counts.itertuples(index=False)
    }


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    values = {
        column: query_duckdb(data_dir, f"select {column} from {table}")[0].to_numpy()
        for table, columns in VALID_RANGES.items()
        for column in columns
    }
    rows = approx_measure_quantiles(spark, data_dir).collect()
    assert len(rows) == 77
    for column, percentile, count, estimate in rows:
        finite_values = values[column][np.isfinite(values[column])]
        assert count == len(finite_values)
        if not count:
            assert estimate is None
            continue
        assert estimate in finite_values
        assert (finite_values < estimate).sum() <= (
            percentile / 100 + 0.001
        ) * count + 1
        assert (finite_values <= estimate).sum() >= (
            percentile / 100 - 0.001
        ) * count - 1


def test_sample_keeps_all_incidents_and_ten_percent_of_other_trips_per_date(
    spark, warehouse, data_dir
):
    trips = query_duckdb(
        data_dir,
        """select trip_id, coalesce(min(trip_date)::varchar, 'undated') as day, day[:7] as month,
            (trip_id in (select trip_id from incidents where incident_type is not null)) is true
                as hit
        from trips where trip_id is not null group by trip_id""",
    ).to_pandas()
    sample = dashboard_sample(spark, data_dir, warehouse.root).toArrow().to_pandas()
    trips = trips.merge(sample, on="trip_id", how="left", validate="one_to_one")
    sampled_trips = trips.dropna()
    assert len(sampled_trips) == len(sample)
    assert (sampled_trips.period == sampled_trips.month).all()
    assert (sampled_trips.had_incident == sampled_trips.hit).all()
    assert (trips[trips.hit].weight == 1).all()
    for _, weights in trips[~trips.hit].groupby("month").weight:
        assert weights.count() == math.ceil(len(weights) / 10)
        assert weights.sum() == pytest.approx(len(weights))
    for _, weights in trips[~trips.hit].groupby("day").weight:
        assert weights.count() == pytest.approx(len(weights) / 10, abs=2)
    extract_df = warehouse.read("dashboard_extract")
    assert {row.trip_id for row in extract_df.collect()} == set(sample.trip_id)


def test_sample_does_not_depend_on_partitioning(spark, awkward_dir):
    expected = to_multiset(dashboard_sample(spark, awkward_dir))
    with routes_of_large_inputs(spark):
        assert to_multiset(dashboard_sample(spark, awkward_dir)) == expected


def compute_bootstrap_correlations(df, weights):
    """Compute each score's weighted correlation with `had_incident` for each row of `weights`."""
    correlations = []
    for score in SCORE_COLUMNS:
        is_finite = np.isfinite(df[score]).to_numpy()
        x = df[score].to_numpy()[is_finite]
        y = df.had_incident.to_numpy()[is_finite]
        normalized_weights = weights[:, is_finite] / weights[:, is_finite].sum(
            axis=1, keepdims=True
        )
        mean_x = normalized_weights @ x
        mean_y = normalized_weights @ y
        variance_product = (
            (normalized_weights @ x**2 - mean_x**2) * mean_y * (1 - mean_y)
        )
        correlations.append(
            (normalized_weights @ (x * y) - mean_x * mean_y) / np.sqrt(variance_product)
        )
    return np.column_stack(correlations)


def test_intervals_do_not_depend_on_partitioning(spark, awkward_dir):
    df = read_analytical(spark, awkward_dir)
    assert to_multiset(bootstrap_correlations(df)) == to_multiset(
        bootstrap_correlations(df.repartition(5))
    )


def test_empty_input_returns_null_intervals(spark, empty_dir):
    intervals_df = bootstrap_correlations(read_analytical(spark, empty_dir)).drop(
        "risk_column"
    )
    assert to_multiset(intervals_df) == {(None,) * 4: 12}
