import math
from collections import Counter, defaultdict

import pytest

from haulsight.llm.corpus import text_or_empty
from haulsight.llm.kneser_ney import FALLBACK_DISCOUNTS, perplexities, train_kneser_ney
from haulsight.llm.perplexity_filter import (
    classify_quality,
    drop_low_quality,
    perplexity_verdicts,
)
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
from tests.support import to_multiset

TRAINING_TEXTS = [generate_text(n, 200) for n in range(40)] + ["", "one", None]
TEXTS_TO_SCORE = [
    TRAINING_TEXTS[0],
    generate_text(77, 300),
    generate_text(78, 40, "de"),
    "",
    "one",
    "unheard",
    None,
]
CLEAN_ROWS = [
    make_row(n, generate_text(n, 150, lang), lang)
    for n, lang in enumerate(["en", "en", "en", "de"] * 60)
]
# Synthetic texts, deliberately corrupted.
JUNK_ROWS = [
    make_row(1000 + n, generate_text(n, 150, lang).replace(" ", "$$ "), lang)
    for n, lang in enumerate(["en", "de"])
]


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing.

    Tokens 0 and 1 mark the start and end of a text.
    """

    def __init__(self, texts, order):
        padded_sequences = [[0, *tokenize(text), 1] for text in texts]
        raw_counts = Counter(
            tuple(tokens[i : i + n])
            for tokens in padded_sequences
            for n in range(1, order + 1)
            for i in range(len(tokens) - n + 1)
        )
        del raw_counts[(0,)]
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.order = order
        self.after = defaultdict(dict)
        counts_of_counts = Counter()
        for ngram, count in raw_counts.items():
            adjusted_count = (
                count
                if len(ngram) == order or ngram[0] == 0
                else continuation_counts[ngram]
            )
            self.after[ngram[:-1]][ngram[-1]] = adjusted_count
            counts_of_counts[len(ngram), adjusted_count] += 1
        self.discounts = {}
        for n in range(1, order + 1):
            t = [counts_of_counts[n, k] for k in range(5)]
            estimates = [
                k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                for k in (1, 2, 3)
                if all(t[1:])
            ]
            self.discounts[n] = [
                0,
                *(
                    estimates
                    if estimates and min(estimates) > 0
                    else FALLBACK_DISCOUNTS
                ),
            ]

    def probability(self, word, context):
        lower_order_prob = (
            self.probability(word, context[1:])
            if context
            else 1 / (len(self.after[()]) + 1)
        )
        if not (counts := self.after.get(context)):
            return lower_order_prob
        discounts = self.discounts[len(context) + 1]
        word_count = counts.get(word, 0)
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            word_count - discounts[min(word_count, 3)] + backoff_mass * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text):
        tokens = (0, *tokenize(text), 1)
        contexts = (
            tokens[max(i - self.order + 1, 0) : i] for i in range(1, len(tokens))
        )
        log_probs = [
            math.log(self.probability(*pair)) for pair in zip(tokens[1:], contexts)
        ]
        return math.exp(-sum(log_probs) / len(log_probs))


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    def create_texts_df(texts):
        return create_documents_df(spark, make_rows(texts)).select(
            "doc_id", text_or_empty().alias("text")
        )

    def compute_perplexities(order, num_frequent):
        model = train_kneser_ney(create_texts_df(TRAINING_TEXTS), order)
        return [
            r.perplexity
            for r in sorted(
                perplexities(
                    create_texts_df(TEXTS_TO_SCORE), model, num_frequent
                ).collect()
            )
        ]

    trusted_df = create_local_dataframe(
        spark, [r[:1] for r in CLEAN_ROWS * 2] + [(None,), (9999,)], "doc_id long"
    )
    corpus_df = create_documents_df(spark, CLEAN_ROWS + JUNK_ROWS + EDGE_CASE_ROWS)
    cases = {
        "1": lambda: compute_perplexities(1, 10**6),
        "3": lambda: compute_perplexities(3, 300),
        "4": lambda: compute_perplexities(4, 0),
        "verdicts": lambda: classify_quality(corpus_df, trusted_df, order=2).collect(),
        "kept": lambda: check_and_collect_documents(
            drop_low_quality(corpus_df, trusted_df, order=2)
        ),
        "untrusted": lambda: classify_quality(
            corpus_df, trusted_df.limit(0), order=2
        ).collect(),
        "empty": lambda: classify_quality(
            create_documents_df(spark, []), trusted_df, order=2
        ).collect(),
        "sample": lambda: perplexity_verdicts(spark, medium_dir).collect(),
    }
    return run_cases_concurrently(spark, cases)


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(TRAINING_TEXTS[:5], 3)
    for context in [(0,), tuple(tokenize(TRAINING_TEXTS[0])[:2]), ("never", "seen")]:
        total = sum(
            model.probability(word, context) for word in [*model.after[()], "unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_perplexities_match_reference_model(results, order):
    model = ReferenceKneserNeyModel(TRAINING_TEXTS, order)
    assert results[str(order)].result() == pytest.approx(
        [model.perplexity(t) for t in TEXTS_TO_SCORE]
    )


def test_rejects_low_quality_documents_with_per_language_thresholds(results):
    classified_rows = results["verdicts"].result()
    kept_ids = {r.doc_id for r in classified_rows if r.kept}
    assert kept_ids >= {r[0] for r in CLEAN_ROWS}
    assert not kept_ids & {r[0] for r in JUNK_ROWS}
    thresholds = {r.lang: r.threshold for r in classified_rows}
    assert thresholds["de"] > thresholds["en"]


def test_edge_case_rows_are_classified_and_filtered_consistently(results):
    classified_rows = results["verdicts"].result()
    input_rows = CLEAN_ROWS + JUNK_ROWS + EDGE_CASE_ROWS
    assert to_multiset(r[:3] for r in classified_rows) == to_multiset(
        (r[0], r[2], len(tokenize(r[1])) + 1) for r in input_rows
    )
    assert all(r.kept for r in classified_rows if r.lang is None)
    assert to_multiset(r[0] for r in results["kept"].result()) == to_multiset(
        r.doc_id for r in classified_rows if r.kept
    )


def test_keeps_all_documents_when_trusted_set_is_empty(results):
    assert {(r.perplexity, r.kept) for r in results["untrusted"].result()} == {
        (1.0, True)
    }
    assert results["empty"].result() == []


def test_sample_corpus_classification_matches_labels(results, medium_dir):
    labels = {
        r["doc_id"]: r["quality"]
        for r in query_duckdb(medium_dir, "from labels").to_pylist()
    }
    confusion_matrix = Counter(
        (labels.get(r.doc_id), r.kept) for r in results["sample"].result()
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
