import re
from collections import Counter

import numpy as np
import pytest

from haulsight.llm.quality_rules import (
    FIXED_RULES_SQL,
    apply_quality_rules,
    drop_outliers,
    quality_rule_verdicts,
)
from haulsight.llm.robust_covariance import chi_square_quantile, with_robust_distances
from haulsight.sources.tables import create_local_dataframe
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    query_duckdb,
    make_rows,
    check_and_collect_documents,
    generate_text,
    make_row,
    run_cases_concurrently,
    tokenize,
)
from tests.support import assert_same_table, to_multiset


def make_tabular_text(seed):
    return generate_text(seed, 200).replace(" ", " | ")


# Pipe-delimited text is normal in the "tables" source but a synthetic outlier in "web".
MULTI_SOURCE_ROWS = [
    *(make_row(n, generate_text(n, 200)) for n in range(100)),
    *(make_row(n, make_tabular_text(n), source="tables") for n in range(100, 400)),
    make_row(400, make_tabular_text(400)),
]
METRIC_ROWS = EDGE_CASE_ROWS + make_rows(
    [
        "a b c d e a b c d e",
        "a a a a a a",
        "a b c d e A b c d e",
        "x\n \nx\n \nx \nx\r\nx",
        "<#é>",
    ]
)
COVARIANCE = np.array([[400.0, 380.0], [380.0, 400.0]])


def brute_force_quality_metrics(text):
    words = tokenize(text, lower=False)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


@pytest.fixture(scope="module")
def cloud():
    """Correlated 2D points, 20% of which are off-diagonal outliers within both marginal ranges."""
    rng = np.random.default_rng(0)
    return np.vstack(
        [
            rng.multivariate_normal([0, 0], COVARIANCE, 4000),
            rng.normal([25, -25], 1, (1000, 2)),
        ]
    )


@pytest.fixture(scope="module")
def results(spark, medium_dir, cloud):
    rows = [(n, 1, vector) for n, vector in enumerate(cloud.tolist())]
    points_df = create_local_dataframe(
        spark, rows, "id long, grp long, vector array<double>"
    )
    cases = {
        "cloud": lambda: [
            r.distance for r in sorted(with_robust_distances(points_df, 2).collect())
        ],
        "counted": lambda: apply_quality_rules(
            create_documents_df(spark, METRIC_ROWS)
        ).collect(),
        "sources": lambda: check_and_collect_documents(
            drop_outliers(
                create_documents_df(spark, MULTI_SOURCE_ROWS + EDGE_CASE_ROWS[:5])
            )
        ),
        "empty": lambda: apply_quality_rules(create_documents_df(spark, [])).collect(),
        "sample": lambda: quality_rule_verdicts(spark, medium_dir).toArrow(),
    }
    return run_cases_concurrently(spark, cases)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.4494, abs=1e-4)


def test_robust_distances_detect_outliers_masked_by_sample_covariance(results, cloud):
    def mahalanobis_distances(center, covariance):
        return np.sqrt(
            np.einsum(
                "ij,jk,ik->i", cloud - center, np.linalg.inv(covariance), cloud - center
            )
        )

    robust_distances = np.array(results["cloud"].result())
    assert mahalanobis_distances(cloud.mean(axis=0), np.cov(cloud.T))[4000:].max() < 3
    assert robust_distances[4000:].min() > 5
    assert robust_distances[:4000] == pytest.approx(
        mahalanobis_distances(0, COVARIANCE)[:4000], rel=0.3, abs=0.15
    )


def test_quality_metrics_match_brute_force(results):
    actual = results["counted"].result()
    assert to_multiset(r[:7] for r in actual) == to_multiset(
        (r[0], *brute_force_quality_metrics(r[1])) for r in METRIC_ROWS
    )
    assert all(
        np.isfinite(r.distance) and not (r.base_failed and r.kept) for r in actual
    )
    assert results["empty"].result() == []


def test_outliers_are_detected_per_source(results):
    assert to_multiset(results["sources"].result()) == to_multiset(
        MULTI_SOURCE_ROWS[:-1]
    )


def test_sample_corpus_matches_sql_and_labels(results, medium_dir):
    actual = results["sample"].result()
    assert_same_table(
        actual.drop(["kept", "distance"]), query_duckdb(medium_dir, FIXED_RULES_SQL)
    )
    labels = {
        r["doc_id"]: r["quality"]
        for r in query_duckdb(medium_dir, "from labels").to_pylist()
    }
    confusion_matrix = Counter(
        (labels.get(r["doc_id"]), r["kept"])
        for r in actual.to_pylist()
        if not r["base_failed"]
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
