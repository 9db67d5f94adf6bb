"""Interpretable models that predict `had_incident` from the twelve risk scores.

All models are trained on the analytical rows in which every score is finite.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulsight.functions.numeric import all_finite
from haulsight.functions.scores import RISK_COLUMNS
from haulsight.operators.cross_products import pairwise_scatter
from haulsight.operators.logistic import fit_logistic
from haulsight.plans.analytical import read_analytical
from haulsight.session import materialise, temporary_steps
from haulsight.sources.tables import create_local_dataframe
from haulsight.sources.warehouse import Warehouse

ODDS_MODEL_TABLE = "incident_odds_model"
TERMS = ("intercept", *RISK_COLUMNS)
MIN_ROWS_PER_OUTCOME = 100
TARGET_SCORE = 3
FIT_TIE_TOLERANCE = 1e-10
# A score is collinear once the selected scores explain all but this fraction of its variance.
COLLINEARITY_TOLERANCE = 1e-10


def select_fully_scored(df: DataFrame, *exprs: str) -> DataFrame:
    """Select the scores, `had_incident` and any SQL `exprs` from rows with all scores finite."""
    return df.filter(all_finite(*RISK_COLUMNS)).selectExpr(
        *RISK_COLUMNS, "had_incident", *exprs
    )


def fit_odds(training_df: DataFrame) -> DataFrame:
    """Fit a ridge logistic regression and return the `coefficient` of each `term`.

    Coefficients are null unless both classes are present. `training_df` comes from
    `select_fully_scored` and is scanned several times, so it should be materialised.
    """
    count, base_rate = training_df.selectExpr("count(*)", "avg(had_incident)").first()
    weights = [None] * len(TERMS)
    if count and 0 < base_rate < 1:
        weights = fit_logistic(training_df, RISK_COLUMNS, "had_incident", [base_rate])[
            0
        ]
    return create_local_dataframe(
        training_df.sparkSession,
        [
            (term, coefficient, count)
            for term, coefficient in zip(TERMS, weights, strict=True)
        ],
        "term string, coefficient double, training_rows bigint",
    )


def _probability_sql(
    weights: Mapping[str, float | None], capped_column: str | None = None
) -> str:
    """Build SQL for the predicted probability, capping `capped_column` at `TARGET_SCORE`."""
    if weights["intercept"] is None:
        return "double(null)"
    values = {
        s: f"least({s}, {TARGET_SCORE})" if s == capped_column else s
        for s in RISK_COLUMNS
    }
    effects = " + ".join(
        f"{weights[score]}d * {value}" for score, value in values.items()
    )
    return f"1 / (1 + exp(-({weights['intercept']}d + {effects})))"


def apply_odds(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `probability` predicted by a `fit_odds` model, or null if a score is missing."""
    weights = dict(model.select("term", "coefficient").collect())
    return df.withColumn("probability", F.expr(_probability_sql(weights)))


def estimate_prevention(df: DataFrame, model: DataFrame) -> DataFrame:
    """Estimate the reduction in expected incidents from capping each score at `TARGET_SCORE`.

    The other scores are held fixed. This is a what-if analysis on observational data and does not
    establish causation. The shares of different factors overlap, so they are not additive.
    """
    weights = dict(model.select("term", "coefficient").collect())
    totals = ", ".join(
        f"'{s}', sum({_probability_sql(weights, s)})" for s in RISK_COLUMNS
    )
    return (
        select_fully_scored(df)
        .selectExpr(
            f"sum({_probability_sql(weights)}) as expected", f"map({totals}) as totals"
        )
        .selectExpr("explode(totals) as (risk_column, remaining)", "expected")
        .selectExpr(
            "risk_column",
            "expected as expected_incidents",
            "expected - remaining as prevented_incidents",
            "1 - remaining / expected as prevented_share",
        )
    )


def backtest_quarters(df: DataFrame, min_rows: int = MIN_ROWS_PER_OUTCOME) -> DataFrame:
    """Evaluate each quarter with a model trained on all earlier quarters.

    Quarters with fewer than `min_rows` training rows in either class are skipped.
    """
    quarter_sql = "trunc(trip_date, 'QUARTER') as quarter_start"
    scored = materialise(
        select_fully_scored(df.filter("trip_date is not null"), quarter_sql)
    )
    history = Window.orderBy("quarter_start").rowsBetween(Window.unboundedPreceding, -1)
    quarters = sorted(
        scored.groupBy("quarter_start")
        .agg(F.expr("count(*) as n"), F.expr("sum(had_incident) as hits"))
        .select(
            "quarter_start",
            *(F.sum(name).over(history).alias(name) for name in ("n", "hits")),
        )
        .filter(f"least(hits, n - hits) >= {min_rows}")
        .collect()
    )
    models = []
    if quarters:
        # Prevent leakage: exclude each row from the models for its own and earlier quarters.
        first_model = " + ".join(
            f"int(quarter_start >= date'{start}')" for start, _, _ in quarters
        )
        base_rates = [incidents / n for _, n, incidents in quarters]
        weights = fit_logistic(
            scored, RISK_COLUMNS, "had_incident", base_rates, first_model
        )
        models = [
            (start, n, list(w))
            for (start, n, _), w in zip(quarters, weights, strict=True)
        ]
    schema = "quarter_start date, training_rows bigint, w array<double>"
    logit = " + ".join(
        f"w[{i}] * {value}" for i, value in enumerate(["1", *RISK_COLUMNS])
    )
    log_loss = "greatest(logit, 0) - had_incident * logit + log1p(exp(-abs(logit)))"
    # Safe to broadcast: there is only one model per calendar quarter.
    return (
        scored.join(
            F.broadcast(create_local_dataframe(df.sparkSession, models, schema)),
            "quarter_start",
        )
        .selectExpr("*", f"{logit} as logit", "1 / (1 + exp(-logit)) as probability")
        .groupBy("quarter_start", "training_rows")
        .agg(
            F.expr("count(*) as test_rows"),
            F.expr("avg(had_incident) as observed_rate"),
            F.expr("avg(probability) as predicted_rate"),
            F.expr(f"avg({log_loss}) as log_loss"),
            F.expr("avg(pow(probability - had_incident, 2)) as brier"),
        )
        .orderBy("quarter_start")
    )


def select_stepwise(df: DataFrame) -> DataFrame:
    """Run forward selection, adding the score that most improves a linear fit's R squared.

    The scatter matrix is computed in one pass. Each selected score is then projected out of the
    remaining ones.
    """
    names = [*sorted(RISK_COLUMNS), "had_incident"]
    pairs = pairwise_scatter(select_fully_scored(df), names).collect()
    scatter = np.zeros((len(names), len(names)))
    for pair in pairs:
        if pair.aa and pair.bb:
            scatter[names.index(pair.column_a), names.index(pair.column_b)] = pair.ab
    variances = scatter.diagonal().copy()
    remaining = list(range(len(RISK_COLUMNS))) if variances[-1] else []
    steps, r_squared = [], 0.0
    while remaining:
        eligible = [
            i
            for i in remaining
            if scatter[i, i] > COLLINEARITY_TOLERANCE * variances[i]
        ]
        gains = dict.fromkeys(remaining, 0.0)
        gains.update(
            {i: scatter[i, -1] ** 2 / scatter[i, i] / variances[-1] for i in eligible}
        )
        best = next(
            i for i in remaining if gains[i] >= max(gains.values()) - FIT_TIE_TOLERANCE
        )
        if best in eligible:
            scatter -= np.outer(scatter[best], scatter[best]) / scatter[best, best]
        remaining.remove(best)
        r_squared += gains[best]
        steps.append((len(steps) + 1, names[best], r_squared, pairs[0].pair_rows))
    schema = "step int, risk_column string, r_squared double, row_count bigint"
    return create_local_dataframe(df.sparkSession, steps, schema)


def incident_model_odds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the incident model, and return the odds ratio per point of each score."""
    with temporary_steps(spark):
        model = fit_odds(
            materialise(select_fully_scored(read_analytical(spark, data_dir)))
        )
    saved_model = Warehouse(spark, output_dir).replace(
        ODDS_MODEL_TABLE, model.coalesce(1)
    )
    return saved_model.selectExpr(
        "term", "exp(coefficient) as odds_ratio", "training_rows"
    )


def incident_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the incident model by quarter, training only on earlier trips."""
    return backtest_quarters(read_analytical(spark, data_dir))


def preventable_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many incidents would be prevented by capping each factor at a low score."""
    scored = materialise(select_fully_scored(read_analytical(spark, data_dir)))
    model = Warehouse(spark, output_dir).replace(
        ODDS_MODEL_TABLE, fit_odds(scored).coalesce(1)
    )
    return estimate_prevention(scored, model)


def stepwise_factor_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the factors by incremental R squared, so shared variance is not counted twice."""
    return select_stepwise(read_analytical(spark, data_dir))
