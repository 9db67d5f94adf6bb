"""Helpers for reading documents, building row keys and materializing intermediate results."""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.session import default_settings, temporary_folder, temporary_steps

STEP_SETTINGS = {
    # Delete shuffle files when their query ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit batch size, as each batch has several copies in JVM off-heap memory and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Composite key that identifies rows even with duplicate or null ids. Exact duplicates share a key.
ROW_KEY_COLUMNS = ("doc_id", "row_key")


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty(column: str | Column = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def valid_utf8_text(column: str | Column = "text") -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, for character-level code."""
    return F.make_valid_utf8(text_or_empty(column))


def row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], text_or_empty(docs["text"]))


def select_keyed_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select `ROW_KEY_COLUMNS` and `text`, followed by `extra_columns`."""
    return docs.select(
        "doc_id",
        row_key(docs).alias("row_key"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def get_id_type(docs: DataFrame) -> str:
    return dict(docs.dtypes)["doc_id"]


def build_row_schema(docs: DataFrame, extra_fields: str) -> str:
    """Build a DDL schema of `ROW_KEY_COLUMNS` followed by `extra_fields`."""
    return f"doc_id {get_id_type(docs)}, row_key long, {extra_fields}"


def join_on_row_keys(
    left: DataFrame, right: DataFrame, how: str = "left", *extra_keys: str
) -> DataFrame:
    """Null-safe join on `ROW_KEY_COLUMNS` plus `extra_keys`; the key must be unique in `right`."""
    key_aliases = {key: f"fact_{key}" for key in (*ROW_KEY_COLUMNS, *extra_keys)}
    join_condition = " and ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def row_join_condition(docs: DataFrame, report: DataFrame) -> Column:
    """Return the condition for joining documents, with any columns, to a materialized report."""
    return docs["doc_id"].eqNullSafe(report["doc_id"]) & (
        row_key(docs) == report["row_key"]
    )


def make_unique_column_name(docs: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `docs`."""
    used_names = {column.lower() for column in docs.columns}
    while name in used_names:
        name += "_"
    return name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if present."""
    docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each of the sorted, disjoint code point spans (`start`, `end`) with `replacement`."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(text).cast("long"))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substr(text, start + 1, end - start)
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, replacement)).otherwise(
        text
    )


def materialize(
    df: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to shared scratch space, clean up its shuffle files and read it back.

    This truncates the lineage and, unlike caching, survives executor loss.
    """
    spark = df.sparkSession
    path = path or temporary_folder(spark, "step")
    with default_settings(spark, STEP_SETTINGS):
        df.write.parquet(path, "errorifexists", list(partition_by))
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to `materialize` its result and delete its intermediate outputs."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = temporary_folder(df.sparkSession, "step")
        with temporary_steps(df.sparkSession):
            return materialize(step(df, *args, **kwargs), path)

    return wrapper


def text_hash_fraction(seed: int = 0) -> Column:
    """Hash the text to a number in [0, 1), so that duplicate texts get the same value."""
    return F.pmod(F.xxhash64(text_or_empty(), F.lit(seed)), F.lit(2**40)) / 2**40
