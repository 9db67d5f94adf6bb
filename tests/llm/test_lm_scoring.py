import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from haulsight.llm import maxent
from haulsight.llm.lm_scoring import (
    language_model_scores,
    score_texts,
    train_language_model,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    query_duckdb,
    make_rows,
    generate_text,
    run_cases_concurrently,
    tokenize,
)

CELLS = maxent.NUM_OUTCOMES**2
RNG = random.Random(0)
# Every third word repeats the number from two words earlier, which only a skip-gram can capture.
SKIP_GRAM_TEXTS = [
    " ".join(
        f"a{(n := RNG.randrange(8))} b{RNG.randrange(5000)} c{n}" for _ in range(40)
    )
    for _ in range(300)
]
TRAINING_ROWS = EDGE_CASE_ROWS[:10] + make_rows(generate_text(n, 50) for n in range(20))


def compute_unigram_scores(training_texts, texts):
    counts = Counter(
        token for text in training_texts for token in [*tokenize(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for text in texts:
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        yield len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((c + 0.1) / smoothed_total) for c in token_counts
        )


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    def make_case(training_rows, rows, num_partitions=3, **options):
        def run():
            training_df = create_documents_df(spark, training_rows, num_partitions)
            model = train_language_model(
                training_df, table_rows=4096, steps=4, **options
            )
            return sorted(
                score_texts(create_documents_df(spark, rows), model).collect(),
                key=lambda r: r[1:],
            )

        return run

    corrupted_text = (
        SKIP_GRAM_TEXTS[0].replace("c0", "c").replace("c1", "c0").replace("c ", "c1 ")
    )
    cases = {
        "odd": make_case(TRAINING_ROWS, EDGE_CASE_ROWS, frequent_words=50),
        "one partition": make_case(TRAINING_ROWS, EDGE_CASE_ROWS, 1, frequent_words=50),
        "echoes": make_case(
            make_rows(SKIP_GRAM_TEXTS[1:]),
            make_rows([SKIP_GRAM_TEXTS[0], corrupted_text]),
        ),
        "untrained": make_case([], EDGE_CASE_ROWS[:5]),
        "empty": make_case([], []),
        "sample": lambda: language_model_scores(spark, medium_dir)
        .orderBy("doc_id")
        .collect(),
    }
    return run_cases_concurrently(spark, cases)


@pytest.fixture(scope="module")
def random_model():
    rng = np.random.default_rng(0)
    base_mass = rng.random((maxent.NUM_OUTCOMES, maxent.NUM_OUTCOMES))
    weights = rng.normal(size=(2, 7, maxent.NUM_OUTCOMES))
    histories = rng.integers(
        2**64, size=(len(maxent.HISTORY_OFFSETS), 50), dtype=np.uint64
    )
    return weights, base_mass / base_mass.sum(), histories, rng.integers(CELLS, size=50)


def test_conditional_probabilities_sum_to_one(random_model):
    weights, base_mass, histories, _ = random_model
    lift = maxent.log10_lift(
        weights, base_mass, histories[:, :1].repeat(CELLS, axis=1), np.arange(CELLS)
    )
    assert (base_mass.ravel() * 10**lift).sum() == pytest.approx(1)


def test_gradient_equals_observed_minus_expected_counts(random_model):
    weights, *data = random_model
    counts = maxent.init_feature_counts(weights)
    maxent.add_feature_counts(counts, weights, *data)
    perturbation = 1e-6 * np.random.default_rng(1).normal(size=weights.shape)
    gain = (
        maxent.log10_lift(weights + perturbation, *data)
        - maxent.log10_lift(weights, *data)
    ).sum()
    assert gain * math.log(10) == pytest.approx(
        ((counts[0] - counts[1]) * perturbation).sum(), rel=1e-3
    )


def test_edge_case_unigram_scores_match_reference_for_frequent_and_rare_words(results):
    expected = compute_unigram_scores(
        [r[1] for r in TRAINING_ROWS], [r[1] for r in EDGE_CASE_ROWS]
    )
    actual = results["odd"].result()
    assert np.array([r[1:4] for r in actual]) == pytest.approx(
        np.array(sorted(expected))
    )
    assert Counter(r.doc_id for r in actual) == Counter(r[0] for r in EDGE_CASE_ROWS)
    assert all(-math.inf < r.score < 0 for r in actual)


def test_model_is_independent_of_partitioning(results):
    single_partition_scores, multi_partition_scores = (
        [r.score for r in results[name].result()] for name in ("one partition", "odd")
    )
    assert single_partition_scores == pytest.approx(multi_partition_scores, rel=1e-4)


def test_learns_skip_gram_dependency(results):
    original, corrupted = sorted(results["echoes"].result())
    assert original.score > original.base_score + 40
    assert original.score > corrupted.score + 2


def test_untrained_model_assigns_probability_one_to_every_token(results):
    assert {r[2:] for r in results["untrained"].result()} == {(0, 0.0, 0.0)}
    assert results["empty"].result() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(results, medium_dir):
    docs = query_duckdb(
        medium_dir, "select doc_id, text from documents order by doc_id"
    ).to_pylist()
    held_out_mask = [zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0 for doc in docs]
    texts = [doc["text"] for doc in docs]
    actual = results["sample"].result()
    training_texts = [
        text for text, is_held_out in zip(texts, held_out_mask) if not is_held_out
    ]
    assert [r.held_out for r in actual] == held_out_mask
    assert {r.train_tokens for r in actual} == {
        sum(len(tokenize(text)) + 1 for text in training_texts)
    }
    expected = np.array(list(compute_unigram_scores(training_texts, texts)))
    assert np.array(
        [(r.n_tokens, r.n_known, r.base_score) for r in actual]
    ) == pytest.approx(expected)
    held_out_rows = [r for r in actual if r.held_out]
    assert sum(r.score - r.base_score for r in held_out_rows) > 0.1 * sum(
        r.n_tokens for r in held_out_rows
    )
