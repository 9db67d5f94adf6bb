import zlib
from collections import Counter, defaultdict

import pytest

from haulsight.llm.sharding import assign_shards, document_shards, write_shards
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_rows,
    check_and_collect_documents,
    run_cases_concurrently,
)
from tests.support import to_multiset, routes_of_large_inputs

# 16 groups (2 languages x 2 sources x 4 lengths), each with ten 100-byte rows.
BALANCED_ROWS = [
    (n, "x" * 84, "ab"[n % 2], "cd"[n // 2 % 2], n // 4 % 4) for n in range(160)
]


@pytest.fixture(scope="module")
def sharded(spark, medium_dir):
    def make_case(rows, **options):
        return lambda: assign_shards(
            create_documents_df(spark, rows), **options
        ).collect()

    cases = {
        "grid": make_case(BALANCED_ROWS, target_bytes=2000),
        "copies": make_case(make_rows(["same"] * 69) + make_rows(["same"]), shards=7),
        "odd": make_case(EDGE_CASE_ROWS, shards=3),
        "empty": make_case([], shards=2),
        "sample": lambda: document_shards(spark, medium_dir).collect(),
    }
    with routes_of_large_inputs(spark):
        return run_cases_concurrently(spark, cases)


def get_shard_sizes(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    return sizes


@pytest.mark.parametrize("case", ["grid", "copies", "odd", "sample"])
def test_slots_are_zero_based_and_contiguous(sharded, case):
    slots_by_shard = defaultdict(list)
    for row in sharded[case].result():
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_each_level_splits_on_widest_dimension(sharded):
    expected = {
        doc_id: 4 * (lang == "b") + 2 * (source == "d") + (n_chars > 1)
        for doc_id, _, lang, source, n_chars in BALANCED_ROWS
    }
    assert {row.doc_id: row.shard for row in sharded["grid"].result()} == expected


def test_duplicates_are_balanced_across_odd_shard_count(sharded):
    assert get_shard_sizes(sharded["copies"].result()) == dict.fromkeys(range(7), 200)


def test_every_edge_case_row_is_assigned_a_shard(sharded):
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded_docs
    ]
    assert to_multiset(row[:3] for row in sharded["odd"].result()) == to_multiset(
        expected
    )
    assert sharded["empty"].result() == []


def test_sample_corpus_shard_sizes_are_within_one_document_of_target(sharded):
    rows = sharded["sample"].result()
    sizes = get_shard_sizes(rows)
    max_doc_size = max(row.size for row in rows)
    assert sorted(sizes) == list(range(40))
    assert all(abs(size - sizes.total() / 40) < max_doc_size for size in sizes.values())


def test_write_shards_preserves_all_rows(spark, tmp_path):
    write_shards(
        create_documents_df(spark, EDGE_CASE_ROWS), str(tmp_path / "shards"), shards=2
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert {row.shard_ for row in written_df.collect()} == {0, 1}
    assert to_multiset(
        check_and_collect_documents(written_df.drop("shard_"))
    ) == to_multiset(EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "options", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}]
)
def test_requires_exactly_one_of_shards_or_target_bytes(spark, options):
    with pytest.raises(ValueError, match="either"):
        assign_shards(create_documents_df(spark, []), **options)
