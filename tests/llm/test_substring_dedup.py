import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulsight.llm.substring_dedup import deduplicate_substrings, repeated_passages
from haulsight.llm.suffix_sort import compute_lcp_array, sort_suffixes
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    query_duckdb,
    replace_random_words,
    make_rows,
    generate_text,
    run_cases_concurrently,
)
from tests.support import to_multiset, routes_of_large_inputs

PASSAGE = generate_text(1, 80, "fr")
REPEATED_PASSAGE_ROWS = EDGE_CASE_ROWS + make_rows(
    [
        *(
            f"{generate_text(n, 20)} {PASSAGE} {generate_text(-n - 100, 20)}"
            for n in range(10, 40)
        ),
        *(replace_random_words(PASSAGE * 2, n, 2) for n in range(10)),
        *(f"{n}{'q' * n}{n}" for n in (99, 100, 101)),
        *["ab" * 2000, "too short", "too short", PASSAGE, PASSAGE],
    ]
)
RNG = random.Random(0)
BINARY_ALPHABET_ROWS = make_rows(
    "".join(RNG.choices("a\n", k=RNG.randrange(90))) for _ in range(150)
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=70).map(bytes),
    st.integers(1, 80),
)
def test_suffix_and_lcp_arrays_match_brute_force(data, depth):
    array = np.frombuffer(data, np.uint8)
    suffix_array = sort_suffixes(array, depth)
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(array, suffix_array, depth).tolist() == expected_lcp


def brute_force_dedup(rows, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {r[:2] for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(duplicate_mask),
            spans,
            deduplicated,
        )
    return [results[r[:2]] for r in rows]


CASES = {
    "planted": (REPEATED_PASSAGE_ROWS, 100, 1 << 16),
    "crowded anchors": (REPEATED_PASSAGE_ROWS, 100, 300),
    "two letters": (BINARY_ALPHABET_ROWS, 12, 200),
    "single bytes": (make_rows(["abca", "é", "è"]), 1, 200),
    "empty": ([], 100, 1 << 16),
}


@pytest.fixture(scope="module")
def results(spark, small_dir):
    def make_case(rows, *options):
        return lambda: deduplicate_substrings(
            create_documents_df(spark, rows), *options
        ).collect()

    cases = {name: make_case(*args) for name, args in CASES.items()}
    cases["sample"] = lambda: repeated_passages(spark, small_dir).collect()
    return run_cases_concurrently(spark, cases)


def to_result_multiset(rows):
    return to_multiset(
        (*r[:3], tuple(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


@pytest.mark.parametrize("name", CASES)
def test_removed_bytes_match_brute_force(results, name):
    rows, min_length, _ = CASES[name]
    assert to_result_multiset(results[name].result()) == to_multiset(
        brute_force_dedup(rows, min_length)
    )


def test_salting_large_duplicate_group_does_not_change_results(spark):
    rows = make_rows([PASSAGE[:130]] * 60 + [PASSAGE])
    with routes_of_large_inputs(spark):
        actual = deduplicate_substrings(create_documents_df(spark, rows)).collect()
    assert to_result_multiset(actual) == to_multiset(brute_force_dedup(rows, 100))


def test_sample_corpus_matches_brute_force(results, small_dir):
    docs = query_duckdb(small_dir, "select doc_id, text from documents").to_pylist()
    expected = brute_force_dedup([tuple(doc.values()) for doc in docs], 100)
    assert to_multiset(map(tuple, results["sample"].result())) == to_multiset(
        (*fields, len(spans), hashlib.sha256(deduplicated).hexdigest())
        for *fields, spans, deduplicated in expected
    )
