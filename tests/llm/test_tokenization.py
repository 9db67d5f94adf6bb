import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from haulsight.llm.tokenization import (
    MODEL_FILE,
    Codec,
    decode,
    encode,
    load_vocabulary,
    token_digests,
    tokenize,
)
from haulsight.sources.tables import create_local_dataframe
from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, query_duckdb
from tests.support import to_multiset, get_query_plan, collect_tuples


@pytest.fixture(scope="module")
def model_path():
    return f"{os.environ['TOKENIZER_DIR']}/{MODEL_FILE}"


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return load_vocabulary(model_path)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.one_of(
        st.text(), st.text("ab -=.*▁\r\n", max_size=80), st.text("  e", max_size=80)
    )
)
def test_encode_matches_sentencepiece(codec, library, text):
    assert codec.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_encode_matches_sentencepiece_on_repeated_chars_and_concatenated_pieces(
    codec, library, vocabulary
):
    rng = random.Random(0)
    pieces = list(vocabulary.scores)
    texts = ["".join(rng.choices(pieces, k=4)) for _ in range(5000)]
    texts += [f"{char * count}x" for char in " -=.*#a0_/" for count in range(70)]
    assert codec.encode(pa.array(texts + pieces)).to_pylist() == library.encode(
        texts + pieces
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.one_of(
            st.integers(0, 300),
            st.integers(0, 2),
            st.integers(0, 31_999),
            st.just(28705),
        )
    )
)
def test_decode_matches_sentencepiece(codec, library, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids)
    ]


def test_control_token_splits_byte_fallback_sequence(codec, library, vocabulary):
    first_id, second_id = (vocabulary.byte_ids[byte] for byte in "é".encode())
    sequences = [[first_id, second_id], [first_id, vocabulary.end_id, second_id]]
    assert codec.decode(
        pa.array(sequences, pa.list_(pa.int32()))
    ).to_pylist() == library.decode(sequences)


def test_edge_case_rows_are_encoded_without_truncation_or_shuffle(spark, library):
    encoded_df = tokenize(create_documents_df(spark, EDGE_CASE_ROWS))
    expected_ids = [
        library.encode(text or "", add_eos=True) for _, text, *_ in EDGE_CASE_ROWS
    ]
    expected = [
        (r[0], tuple(ids), len(ids), library.decode(ids))
        for r, ids in zip(EDGE_CASE_ROWS, expected_ids)
    ]
    assert to_multiset(
        (r.doc_id, tuple(r.ids), *r[2:]) for r in encoded_df.collect()
    ) == to_multiset(expected)
    assert "Exchange" not in get_query_plan(encoded_df)
    assert tokenize(create_documents_df(spark, [])).collect() == []


def test_column_functions_round_trip(spark, vocabulary):
    texts_df = create_local_dataframe(
        spark, [("  two\nlines 🙂 ",), (None,)], "body string"
    )
    ids_df = texts_df.select(encode("body", vocabulary, add_start=True).alias("ids"))
    assert [(r.ids[0], r.ids[-1]) for r in ids_df.collect()] == [(1, 2)] * 2
    assert collect_tuples(ids_df.select(decode("ids", vocabulary))) == [
        ("  two\nlines 🙂 ",),
        ("",),
    ]


def test_sample_corpus_digests_match_sentencepiece(spark, small_dir, library):
    def compute_digests(doc_id, text):
        ids = library.encode(text, add_eos=True)
        texts = " ".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    docs = query_duckdb(small_dir, "select doc_id, text from documents").to_pylist()
    assert to_multiset(token_digests(spark, small_dir)) == to_multiset(
        compute_digests(**doc) for doc in docs
    )
