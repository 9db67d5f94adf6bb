"""Small test corpora and helpers. All words, credentials and corrupted texts are synthetic."""

import random
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future
from itertools import accumulate, product

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.sources.tables import create_local_dataframe
from tests.support import run_concurrently

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row_key hits spans start end count hash size kept serial lot trusted digest grp node shard"
    " slot ids anchor origin threshold perplexity vector whole_text Hits_ a.b"
).split()
SYLLABLES = {
    "en": "th er on an re he in ed wh ly".split(),
    "de": "sch ein ung ver keit ü ö tz pf ie".split(),
    "fr": "eau aux è é ou oi ment que ç elle".split(),
}
VOCABULARY = {
    lang: [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(syllables, repeat=size)
    ]
    for lang, syllables in SYLLABLES.items()
}
ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, 1113)))


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate `num_words` words of synthetic text with punctuation and line breaks."""
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY[lang], cum_weights=ZIPF_CUM_WEIGHTS, k=num_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3], k=num_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Apply `num_edits` random word replacements to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def tokenize(text: str | None, lower: bool = True) -> list[str]:
    data = (text or "").encode()
    return re.findall(r"[^\x20\x09-\x0D]+", (data.lower() if lower else data).decode())


def make_row(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_rows(texts: Iterable[str | None], start_id: int = 0) -> list[tuple]:
    return [make_row(doc_id, text) for doc_id, text in enumerate(texts, start_id)]


EDGE_CASE_ROWS = [
    make_row(-1, None),
    make_row(-2, ""),
    make_row(-3, " \t\n\r\n "),
    make_row(-4, "x"),
    make_row(-5, "Zwei Wörter"),
    make_row(-6, "ÉÇ 日本語 🙂 a b \x00 K ▁ <s> " * 9, None, None),
    make_row(-7, generate_text(-7, 120_000)),
    make_row(-8, "y" * 70_000),
    make_row(-9, generate_text(9001, 60)),
    make_row(-9, generate_text(9001, 60)),
    make_row(-9, generate_text(9002, 60)),
    make_row(-10, generate_text(9001, 60)),
    make_row(None, generate_text(9003, 60)),
    make_row(None, None, None, None),
    make_row(2**63 - 1, generate_text(9004, 30), "", ""),
]


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with `DOCUMENT_SCHEMA` plus placeholder `CONFLICTING_COLUMNS`."""
    docs_df = create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(
        num_partitions
    )
    return docs_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def check_and_collect_documents(docs_df: DataFrame) -> list[tuple]:
    """Assert that a filter left `CONFLICTING_COLUMNS` intact and return its rows without them."""
    assert docs_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
    rows = [tuple(row) for row in docs_df.collect()]
    assert all(set(row[5:]) == {"extra"} for row in rows)
    return [row[:5] for row in rows]


def run_cases_concurrently(
    spark: SparkSession, cases: Mapping[str, Callable]
) -> dict[str, Future]:
    return run_concurrently(spark, lambda name: cases[name](), cases)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "pages"):
            connection.execute(
                f"create view {name} as from '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))
