"""SentencePiece encoding and decoding as column functions. Neither needs a shuffle."""

import os
import re
from collections.abc import Iterator, Sequence
from contextlib import closing

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.llm.batches import (
    iter_chunk_bounds,
    to_list_array,
    counts_to_offsets,
    counts_to_group_ids,
    mark_run_starts,
    iter_text_chunks,
)
from haulsight.llm.corpus import get_id_type, read_corpus, valid_utf8_text
from haulsight.llm.piece_table import SPACE_MARKER, PieceEncoder, Vocabulary

MODEL_FILE = "piece_bpe_32k.model"
# Used to detect models that normalise text or use an algorithm other than BPE.
PROBE_TEXT = "  Unquestionably ﬁne:\tＡ  naïve tokenizer's 1234 thousandfold overextrapolations\n "
# Python's `surrogateescape` handler maps each invalid UTF-8 byte to one of these surrogates.
INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return `doc_id`, token `ids` ending in EOS, `n_tokens` and the `decoded` text for each row.

    The model defaults to `piece_bpe_32k.model` in `$TOKENIZER_DIR`. A null or empty text encodes to
    just the EOS id and decodes to an empty string. Each row is encoded independently and without
    truncation, so duplicate rows produce duplicate results, and `doc_id` may be null or non-unique.
    """
    vocabulary = load_vocabulary(
        model_path or f"{os.environ['TOKENIZER_DIR']}/{MODEL_FILE}"
    )
    texts = docs.select("doc_id", valid_utf8_text().alias("text"))

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with closing(Codec(vocabulary)) as codec:
            for chunk in iter_text_chunks(batches):
                ids = codec.encode(chunk["text"], after=[vocabulary.end_id])
                columns = {
                    "doc_id": chunk["doc_id"],
                    "ids": ids,
                    "decoded": codec.decode(ids),
                }
                yield pa.record_batch(columns)

    schema = f"doc_id {get_id_type(texts)}, ids array<int>, decoded string"
    encoded = texts.mapInArrow(encode_and_decode, schema)
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "decoded"
    )


def encode(
    text: str | Column,
    vocabulary: Vocabulary,
    add_start: bool = False,
    add_end: bool = True,
) -> Column:
    """Encode each text as token ids, treating null as an empty string."""
    prefix_ids = [vocabulary.start_id] * add_start
    suffix_ids = [vocabulary.end_id] * add_end

    @F.arrow_udf("array<int>")
    def piece_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(vocabulary)) as codec:
            yield from (
                codec.encode(texts, prefix_ids, suffix_ids) for texts in batches
            )

    return piece_ids(valid_utf8_text(text))


def decode(ids: str | Column, vocabulary: Vocabulary) -> Column:
    """Decode each array of token ids to text. Nulls are ignored; an invalid id raises an error."""

    @F.arrow_udf("string")
    def decoded_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(vocabulary)) as codec:
            for id_lists in batches:
                bounds = iter_chunk_bounds(id_lists.value_lengths().to_numpy())
                yield pa.concat_arrays(
                    [codec.decode(id_lists[start:end]) for start, end in bounds]
                )

    return decoded_text(F.coalesce(F.array_compact(ids), F.array()))


def load_vocabulary(model_path: str) -> Vocabulary:
    """Load the vocabulary from a SentencePiece model file, which only the driver needs to access.

    The model must use BPE with byte fallback and a dummy prefix space, with no other normalisation
    and no piece that spans two words. Raises `ValueError` otherwise.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    all_ids = range(model.get_piece_size())
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    pieces = {
        i: model.id_to_piece(i)
        for i in all_ids
        if not any(check(i) for check in special_token_checks)
    }
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    surfaces = [pieces.get(i, "").replace(SPACE_MARKER, " ").encode() for i in all_ids]
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
    scores = {piece: model.get_score(piece_id) for piece_id, piece in pieces.items()}
    vocabulary = Vocabulary(
        pieces, scores, byte_ids, surfaces, model.bos_id(), model.eos_id()
    )
    with closing(Codec(vocabulary)) as codec:
        probe_ids = codec.encode(pa.array([PROBE_TEXT]))[0].as_py()
    if (
        not all(map(model.is_byte, byte_ids))
        or any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores)
        or not scores.keys() >= set("".join(scores))
        or probe_ids != model.encode(PROBE_TEXT)
    ):
        raise ValueError(
            f"{model_path} is not a plain merge-type model with byte fallback"
        )
    return vocabulary


class Codec:
    """Encodes and decodes Arrow arrays within one task."""

    def __init__(self, vocabulary: Vocabulary):
        self._encoder = PieceEncoder(vocabulary)
        self._visible = np.array([bool(surface) for surface in vocabulary.surfaces])
        # The second half of `_surfaces` holds start-of-text forms, without the dummy prefix space.
        initial_surfaces = [
            surface.removeprefix(b" ") if piece_id in vocabulary.pieces else surface
            for piece_id, surface in enumerate(vocabulary.surfaces)
        ]
        self._surfaces = pa.array(vocabulary.surfaces + initial_surfaces, pa.binary())

    def close(self) -> None:
        self._encoder.close()

    def encode(
        self, texts: pa.Array, before: Sequence[int] = (), after: Sequence[int] = ()
    ) -> pa.ListArray:
        prefix = np.array(before, np.int32).tobytes()
        suffix = np.array(after, np.int32).tobytes()
        packed = [
            prefix + self._encoder.encode(text) + suffix for text in texts.to_pylist()
        ]
        counts = np.array([len(ids) // 4 for ids in packed])
        return to_list_array(np.frombuffer(b"".join(packed), np.int32), counts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().to_numpy().copy()
        counts = id_lists.value_lengths().to_numpy()
        is_visible = self._visible[ids]
        offsets = counts_to_offsets(counts)
        visible_indices = np.flatnonzero(is_visible)
        ids[
            visible_indices[
                mark_run_starts(counts_to_group_ids(counts)[visible_indices])
            ]
        ] += len(self._visible)
        # Split at control tokens so that bytes on either side cannot combine into one character.
        boundaries = np.union1d(offsets, np.flatnonzero(~is_visible))
        segments = pc.binary_join(
            to_list_array(self._surfaces.take(ids), np.diff(boundaries)), b""
        )
        segments_per_text = np.diff(boundaries.searchsorted(offsets))
        return pc.binary_join(
            to_list_array(_decode_utf8(segments), segments_per_text), ""
        )


def _decode_utf8(segments: pa.Array) -> pa.Array:
    """Decode bytes as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return segments.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            data.decode(errors="surrogateescape") for data in segments.to_pylist()
        )
        return pa.array(
            [INVALID_BYTE_PATTERN.sub("\ufffd", text) for text in escaped], pa.string()
        )
