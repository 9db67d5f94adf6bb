import re

import pytest

from haulsight.llm.decontamination import (
    BENCHMARK_OVERLAP_SQL,
    benchmark_overlap,
    decontaminate,
    find_contamination,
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
)
from tests.support import assert_same_table, to_multiset, get_query_plan

QUESTION = "Ünë two three, four five six seven eight nine ten eleven twelve?"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, "ZWEI wörter"),
    (10, "eleven twelve thirteen"),
    (None, "x"),
    (11, None),
    (12, "?!"),
    (13, generate_text(9001, 60)),
    (13, generate_text(9001, 60)),
]
ROWS = EDGE_CASE_ROWS + make_rows(
    [
        f"🙂 {QUESTION} Thirteen, x - and after.",
        "two three four five six seven eight nine ten",
        "TWO_three-four five six seven eight nine ten\neleven",
        "zwei",
        "wörter zwei WÖRTER",
    ]
)


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text):
    words = split(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        n = min(len(split(item_text)), 10)
        ngrams = {
            tuple(split(item_text)[i : i + n])
            for i in range(len(split(item_text)) - n + 1)
        }
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_local_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string")


def test_contamination_matches_brute_force_with_and_without_chunking(spark, benchmark):
    unchunked = find_contamination(
        create_documents_df(spark, ROWS), benchmark
    ).collect()
    assert to_multiset((*r[:3], tuple(r.item_ids)) for r in unchunked) == to_multiset(
        (doc_id, *brute_force_contamination(text)) for doc_id, text, *_ in ROWS
    )
    chunked = find_contamination(
        create_documents_df(spark, ROWS), benchmark, part_bytes=70
    ).collect()
    assert to_multiset(map(repr, chunked)) == to_multiset(map(repr, unchunked))


def test_drops_only_contaminated_documents(spark, benchmark):
    clean_df = decontaminate(create_documents_df(spark, ROWS), benchmark)
    assert to_multiset(check_and_collect_documents(clean_df)) == to_multiset(
        r for r in ROWS if not brute_force_contamination(r[1])[1]
    )
    assert "Exchange" not in get_query_plan(clean_df)


def test_removes_spans_by_code_point_offset(spark, benchmark):
    docs_df = create_documents_df(
        spark, [ROWS[-5], make_row(7, None), make_row(8, "clean")]
    )
    actual = check_and_collect_documents(
        decontaminate(docs_df, benchmark, remove="spans")
    )
    assert actual == [
        make_row(0, "🙂  - and after."),
        make_row(7, None),
        make_row(8, "clean"),
    ]


def test_empty_tables(spark, benchmark):
    assert find_contamination(create_documents_df(spark, []), benchmark).collect() == []
    assert (
        check_and_collect_documents(
            decontaminate(create_documents_df(spark, ROWS[:6]), benchmark.limit(0))
        )
        == ROWS[:6]
    )


def test_sample_corpus_overlap_matches_reference_sql(spark, small_dir):
    actual = benchmark_overlap(spark, small_dir).toArrow()
    assert any(actual["contaminated"].to_pylist())
    assert_same_table(actual, query_duckdb(small_dir, BENCHMARK_OVERLAP_SQL))
