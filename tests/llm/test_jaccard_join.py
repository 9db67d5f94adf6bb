import random
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulsight.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    cluster_near_duplicates,
)
from haulsight.llm.parity_sketch import ShingleSets, compute_signatures
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    query_duckdb,
    replace_random_words,
    make_rows,
    check_and_collect_documents,
    generate_text,
    run_cases_concurrently,
    tokenize,
)
from tests.support import to_multiset


def make_number_sequence(start, stop):
    return " ".join(map(str, range(start, stop)))


RNG = random.Random(0)
NEAR_DUPLICATE_ROWS = EDGE_CASE_ROWS + make_rows(
    [
        *(replace_random_words(generate_text(1, 150), n, n % 5) for n in range(80)),
        *accumulate(
            range(25),
            lambda text, n: replace_random_words(text, n, 1),
            initial=generate_text(2, 90),
        ),
        *(
            f"{generate_text(3, 60)} {generate_text(n, n % 20)}"
            for n in range(100, 140)
        ),
        *(
            make_number_sequence(0, 12),
            make_number_sequence(0, 11),
            make_number_sequence(100, 111),
            make_number_sequence(100, 110),
        ),
        *("zwei  wörter", "ZWEI WÖRTER", "X", ""),
    ]
)
SHORT_TEXT_ROWS = make_rows(
    " ".join(RNG.sample("abcdefghijklmnopqr", n % 9)) for n in range(120)
)
CASES = {
    "planted": (NEAR_DUPLICATE_ROWS, 3, 0.9),
    "many blocks": (NEAR_DUPLICATE_ROWS, 3, 0.9, 8000),
    "small sets": (SHORT_TEXT_ROWS, 1, 0.6, 5000),
    "empty": ([], 5, 0.8),
}


def get_shingles(text, shingle_size):
    words = tokenize(text)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_connected_components(rows, shingle_size, threshold):
    """Return the row indices in each row's component, using all-pairs Jaccard similarity."""
    shingles = [get_shingles(r[1], shingle_size) for r in rows]
    components = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return components


def brute_force_clusters(rows, shingle_size, threshold):
    for (doc_id, text, *_), cluster in zip(
        rows, find_connected_components(rows, shingle_size, threshold)
    ):
        min_id = min({rows[n][0] for n in cluster} - {None}, default=None)
        yield doc_id, len(get_shingles(text, shingle_size)), min_id, len(cluster)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 700), st.integers(0, 90), st.integers(0, 90), st.integers(0, 10**6)
)
def test_sets_at_threshold_share_a_signature(overlap, left_only, right_only, start):
    texts = [
        make_number_sequence(start, start + left_only + overlap),
        make_number_sequence(
            start + left_only, start + left_only + overlap + right_only
        ),
    ]
    threshold = Fraction(overlap, left_only + overlap + right_only)
    signatures = compute_signatures(
        ShingleSets.of(pa.array(texts), 1), threshold, spare=False
    )
    set_indices = np.repeat(signatures.owners, signatures.counts)
    assert set(signatures.values[set_indices == 0]) & set(
        signatures.values[set_indices == 1]
    )


@pytest.fixture(scope="module")
def results(spark, small_dir):
    def make_case(rows, *options):
        return lambda: to_multiset(
            cluster_near_duplicates(create_documents_df(spark, rows), *options)
        )

    cases = {name: make_case(*args) for name, args in CASES.items()}
    cases["sample"] = lambda: to_multiset(near_duplicate_groups(spark, small_dir))
    cases["kept"] = lambda: check_and_collect_documents(
        drop_near_duplicates(create_documents_df(spark, NEAR_DUPLICATE_ROWS))
    )
    return run_cases_concurrently(spark, cases)


@pytest.mark.parametrize("name", CASES)
def test_clusters_match_brute_force(results, name):
    assert results[name].result() == to_multiset(brute_force_clusters(*CASES[name][:3]))


def test_sample_corpus_clusters_match_brute_force(results, small_dir):
    docs = query_duckdb(small_dir, "select doc_id, text from documents").to_pylist()
    assert results["sample"].result() == to_multiset(
        brute_force_clusters([tuple(d.values()) for d in docs], 3, 0.9)
    )


def test_keeps_one_row_per_cluster(results):
    expected_indices = {
        min(cluster, key=lambda n: (NEAR_DUPLICATE_ROWS[n][0], n))
        for cluster in find_connected_components(NEAR_DUPLICATE_ROWS, 5, 0.8)
    }
    assert to_multiset(results["kept"].result()) == to_multiset(
        NEAR_DUPLICATE_ROWS[n] for n in expected_indices
    )
