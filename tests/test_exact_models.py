"""Check models with a unique solution against naive NumPy references on the edge-case fleet data."""

import numpy as np
import pandas as pd
import pytest

from haulsight.functions.scores import RISK_COLUMNS
from haulsight.jobs import JOBS
from haulsight.models import score_models
from haulsight.models.rates import LEVELS, fit_relativities
from haulsight.operators.logistic import fit_logistic
from haulsight.sources.tables import create_local_dataframe
from tests.support import collect_tuples, run_concurrently, run_reference_query

SCORE_COLUMNS = list(RISK_COLUMNS)
JOB_NAMES = (
    "incident_model_odds",
    "incident_model_backtest",
    "preventable_incidents",
    "stepwise_factor_selection",
    "risk_rule_tree",
    "driver_vehicle_effects",
    "condition_relativities",
)


@pytest.fixture(scope="module")
def result(spark, awkward_dir):
    futures = run_concurrently(
        spark, lambda name: JOBS[name](spark, awkward_dir).toArrow(), JOB_NAMES
    )
    return lambda name: futures[name].result().to_pandas()


@pytest.fixture(scope="module")
def analytical(awkward_dir):
    return run_reference_query(awkward_dir, "analytical").to_pandas()


@pytest.fixture(scope="module")
def scored(analytical):
    return analytical[np.isfinite(analytical[SCORE_COLUMNS]).all(axis=1)]


def build_design_matrix(df, columns=SCORE_COLUMNS):
    return np.column_stack([np.ones(len(df)), df[columns]])


def predict(df, weights):
    return 1 / (1 + np.exp(-build_design_matrix(df) @ weights))


def fit(df):
    x = build_design_matrix(df)
    ridge = np.diag([0] + [1] * 12)
    weights = np.zeros(13)
    for _ in range(100):
        p = predict(df, weights)
        gradient = x.T @ (p - df.had_incident) + ridge @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x + ridge, gradient) / 2
    return weights


@pytest.mark.parametrize("outlier", [1e4, 1e9])
def test_outlier_consistent_with_trend_does_not_change_logistic_fit(spark, outlier):
    rows = [(float(n % 10), int(n * 7 % 13 < n % 10)) for n in range(300)]
    fits = [
        fit_logistic(
            create_local_dataframe(spark, training_rows, "x double, y int"),
            ["x"],
            "y",
            [0.3],
        )[0]
        for training_rows in (rows, [*rows, (outlier, 1)])
    ]
    assert fits[1] == pytest.approx(fits[0])


def test_constant_and_collinear_scores_do_not_improve_r_squared(spark):
    score_exprs = dict.fromkeys(SCORE_COLUMNS, "0.1d") | {
        "risk_speed": "id",
        "risk_route": "0.3d * id + 1",
    }
    df = spark.range(9).selectExpr(
        *(f"{sql} as {score}" for score, sql in score_exprs.items()),
        "int(id > 5) as had_incident",
    )
    steps = score_models.select_stepwise(df).collect()
    remaining_columns = sorted(set(SCORE_COLUMNS) - {"risk_route"})
    assert [step.risk_column for step in steps] == ["risk_route", *remaining_columns]
    assert len({step.r_squared for step in steps}) == 1


@pytest.mark.parametrize(
    ("kept", "hit", "stormy"),
    [
        ("true", "n = 0 or weather_condition = 'Stormy'", 2),
        ("true", "n = 0 and weather_condition != 'Stormy'", 0),
        ("true", "n = 0 and weather_condition != 'Clear'", None),
        ("road_type != 'Urban'", "n = 0", None),
        ("(road_type = 'Urban') = (time_of_day = 'Night')", "n = 0", None),
    ],
)
def test_relativities_are_null_unless_identifiable(spark, kept, hit, stormy):
    level_combinations = pd.MultiIndex.from_product([*LEVELS.values(), [0, 1]])
    df = create_local_dataframe(
        spark, level_combinations, " string, ".join([*LEVELS, "n int"])
    )
    relativities_df = fit_relativities(
        df.where(kept).selectExpr("*", f"int({hit}) as had_incident")
    )
    stormy_df = relativities_df.where("level = 'Stormy'").select("relativity")
    assert collect_tuples(stormy_df) == [(pytest.approx(stormy),)]


def test_models_handle_empty_input(spark, empty_dir):
    futures = run_concurrently(
        spark, lambda name: JOBS[name](spark, empty_dir).collect(), JOB_NAMES
    )
    assert [len(futures[name].result()) for name in JOB_NAMES] == [
        13,
        0,
        12,
        0,
        1,
        0,
        15,
    ]
    assert {row.odds_ratio for row in futures["incident_model_odds"].result()} == {None}
