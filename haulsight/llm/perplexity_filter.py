"""Quality filter that drops documents with high perplexity under a model of trusted text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.llm.corpus import (
    ROW_KEY_COLUMNS,
    select_keyed_texts,
    read_corpus,
    materialize,
    stored_alone,
    text_hash_fraction,
)
from haulsight.llm.kneser_ney import ORDER, perplexities, train_kneser_ney
from haulsight.llm.row_filters import drop_reported_rows
from haulsight.operators.joins import lookup_join

TRAINING_BYTES = 16 << 20
THRESHOLD_QUANTILE = 0.99
THRESHOLD_MULTIPLIER = 1.25


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every document by perplexity, using those labelled as good as the trusted set."""
    return classify_quality(
        read_corpus(spark, data_dir), read_trusted_ids(spark, data_dir)
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def classify_quality(docs: DataFrame, trusted: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, `lang`, `n_tokens`, `perplexity`, `threshold` and `kept` for each row.

    `trusted` lists the `doc_id` of good documents. A Kneser-Ney model of the given `order` is
    trained on a hash-based sample of half their distinct texts, capped at about `training_bytes`.
    The rest are held out for calibration. Each language's threshold is the `quantile` of its
    held-out perplexities times `slack`, and documents at or below it are kept.

    A null language forms its own group. A language with no held-out texts falls back to the
    quantile of all its documents. A null or empty text is scored on its end token only. Rows are
    scored independently, so duplicate rows produce duplicate results. All rows with a trusted id
    are treated as trusted.
    """
    return _classify_documents(docs, trusted, **options).drop("row_key")


def drop_low_quality(docs: DataFrame, trusted: DataFrame, **options) -> DataFrame:
    """Drop the rows that `classify_quality` rejects, preserving all columns."""
    rejected = materialize(
        _classify_documents(docs, trusted, **options)
        .filter("not kept")
        .select(*ROW_KEY_COLUMNS)
    )
    return drop_reported_rows(docs, rejected)


@stored_alone
def _classify_documents(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    order: int = ORDER,
    training_bytes: int = TRAINING_BYTES,
    quantile: float = THRESHOLD_QUANTILE,
    slack: float = THRESHOLD_MULTIPLIER,
) -> DataFrame:
    texts = select_keyed_texts(docs, "lang").withColumn("lot", text_hash_fraction())
    trusted = materialize(
        trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    )
    sizes = texts.select("doc_id", F.octet_length("text").alias("size")).join(
        trusted, "doc_id"
    )
    train_fraction = min(
        0.5, training_bytes / (sizes.agg(F.sum("size")).first()[0] or 1)
    )
    train_df = texts.filter(F.col("lot") < train_fraction).join(
        trusted, "doc_id", "left_semi"
    )
    model = train_kneser_ney(train_df.select("text").distinct(), order)

    scored = perplexities(texts, model)
    holdout_perplexity = F.when(
        F.col("trusted") & (F.col("lot") >= train_fraction), F.col("perplexity")
    )
    baseline = F.coalesce(
        *(F.percentile_approx(c, quantile) for c in (holdout_perplexity, "perplexity"))
    )
    flagged = scored.join(trusted, "doc_id", "left")
    thresholds = materialize(
        flagged.groupBy("lang").agg((baseline * slack).alias("threshold"))
    )

    # Encode the language as JSON to make the join key null-safe.
    join_key = F.to_json(F.array("lang"))
    thresholds = thresholds.select(join_key.alias("language"), "threshold")
    with_thresholds = lookup_join(
        scored.withColumn("language", join_key), thresholds, "language", "inner"
    )
    is_kept = F.expr("perplexity <= threshold as kept")
    return with_thresholds.select(
        *ROW_KEY_COLUMNS, "lang", "n_tokens", "perplexity", "threshold", is_kept
    )
