"""Tests for secret detection and redaction. All credentials, hosts and names are fake."""

import random
import re

import pytest

from haulsight.llm.secret_scan import (
    ALL_PATTERNS,
    STRONG_FINDINGS_SQL,
    STRONG_PATTERNS,
    find_secrets,
    redact_secrets,
    secret_findings,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    query_duckdb,
    make_rows,
    check_and_collect_documents,
    make_row,
)
from tests.support import assert_same_table, to_multiset, get_query_plan

ACCESS = "AKIA" + "MADEUP00" * 2
RANDOM = "madeUp0" * 4
HEX = "0123abcd" * 3
TEXT_FRAGMENTS = [
    *(
        ACCESS,
        ACCESS[:-1],
        RANDOM,
        HEX,
        HEX[:-1],
        "Token = 'abcdef'",
        "token=short",
        "pin: 1234",
    ),
    *(
        "user=ann",
        "https://db.example.test/x",
        "host: db.example.test",
        "\n\n",
        "\n[prod]\n",
    ),
    *("🙂é", "plain words " * 2, "\n"),
]


def brute_force_secret_spans(text, max_distance):
    matches = [
        (match.start(), pattern_index, match.end(), pattern)
        for pattern_index, pattern in enumerate(ALL_PATTERNS)
        for match in re.finditer(pattern.pattern, text or "", re.ASCII)
        if len(match[pattern.group]) >= pattern.min_length
    ]
    scope_boundaries = [
        start for start, _, _, pattern in matches if pattern.role == "break"
    ]
    matches = [
        (*m, sum(offset <= m[0] for offset in scope_boundaries))
        for m in sorted(matches)
        if m[3].role != "break"
    ]
    spans = []
    for start, _, end, pattern, scope in matches:
        is_linked = any(
            (other_pattern.role == "secret") != (pattern.role == "secret")
            and other_scope == scope
            and max(start, other_start) - min(end, other_end) <= max_distance
            for other_start, _, other_end, other_pattern, other_scope in matches
        )
        if is_linked or pattern in STRONG_PATTERNS:
            spans.append(
                (start, end, pattern.kind, pattern in STRONG_PATTERNS, is_linked)
            )
    return tuple(spans)


def test_spans_match_brute_force(spark):
    rng = random.Random(0)
    rows = EDGE_CASE_ROWS + make_rows(
        " ".join(rng.choices(TEXT_FRAGMENTS, k=k % 20)) for k in range(300)
    )
    rows += [rows[-1], make_row(299, HEX), make_row(None, f"{ACCESS} {RANDOM}")]
    findings_df = find_secrets(create_documents_df(spark, rows), reach=25)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_query_plan(findings_df)
    )
    assert to_multiset(
        (r.doc_id, tuple(map(tuple, r.spans))) for r in findings_df.collect()
    ) == to_multiset(
        (doc_id, brute_force_secret_spans(text, 25)) for doc_id, text, *_ in rows
    )


EXPECTED_SPANS_BY_TEXT = {
    RANDOM: [],
    "user=ann https://db.example.test": [],
    f"{ACCESS} {RANDOM}": [("access", 0, 20), ("random", 21, 49)],
    f"{ACCESS}\n\n{RANDOM}": [("access", 0, 20)],
    "user=ann\n[other]\npin=1234": [],
    f"user=ann{' ' * 200}pin=1234": [("login", 0, 8), ("passphrase", 208, 216)],
    f"user=ann{' ' * 201}pin=1234": [],
    f'🙂 API_KEY": "{HEX}"': [("assign", 2, 37), ("hex", 13, 37)],
    "token=token: abcdefg": [],
}


@pytest.fixture(scope="module")
def worked(spark):
    findings = (
        find_secrets(create_documents_df(spark, make_rows(EXPECTED_SPANS_BY_TEXT)))
        .orderBy("doc_id")
        .collect()
    )
    return {
        text: [(s.kind, s.start, s.end) for s in r.spans]
        for text, r in zip(EXPECTED_SPANS_BY_TEXT, findings)
    }


@pytest.mark.parametrize(
    "text", EXPECTED_SPANS_BY_TEXT, ids=range(len(EXPECTED_SPANS_BY_TEXT))
)
def test_weak_matches_require_nearby_linked_match_in_same_scope(worked, text):
    assert worked[text] == EXPECTED_SPANS_BY_TEXT[text]


def test_redaction_merges_overlaps_and_keeps_every_row(spark):
    secret_row = make_row(1, f"é token={HEX}, {ACCESS}\n\n{RANDOM}")
    redacted = check_and_collect_documents(
        redact_secrets(
            create_documents_df(spark, [secret_row, secret_row, *EDGE_CASE_ROWS])
        )
    )
    expected = make_row(1, f"é [REDACTED], [REDACTED]\n\n{RANDOM}")
    assert to_multiset(redacted) == to_multiset([expected, expected, *EDGE_CASE_ROWS])


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(create_documents_df(spark, [])).collect() == []
    assert (
        check_and_collect_documents(redact_secrets(create_documents_df(spark, [])))
        == []
    )


def test_sample_corpus_matches_sql(spark, medium_dir):
    actual = secret_findings(spark, medium_dir).drop("spans", "n_linked").toArrow()
    assert any(actual["n_assign"].to_pylist())
    assert_same_table(actual, query_duckdb(medium_dir, STRONG_FINDINGS_SQL))
