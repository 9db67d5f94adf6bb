"""Two fixed quality rules, plus outlier detection within each language and source."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.llm.corpus import (
    ROW_KEY_COLUMNS,
    select_keyed_texts,
    read_corpus,
    materialize,
)
from haulsight.llm.robust_covariance import chi_square_quantile, with_robust_distances
from haulsight.llm.row_filters import drop_reported_rows
from haulsight.llm.text_statistics import text_statistics

TOO_SHORT = "n_words < 10"
TOO_REPETITIVE = "100 * n_repeat_words > 20 * n_words"
# Fraction of normally distributed vectors that the distance threshold would reject.
FALSE_POSITIVE_RATE = 1e-5

# Maps each variance-stabilized statistic to its scale, the smallest meaningful difference.
# The constants are pseudo-counts typical of ordinary prose, which smooth values for short texts.
STATISTICS = {
    "ln((word_chars + 110) / (n_words + 20))": 0.04,
    "asin(sqrt(n_symbols / (word_chars + 110)))": 0.03,
    "asin(sqrt((n_punctuation + 3) / (word_chars + 110)))": 0.03,
    "asin(sqrt((n_capitals + 2) / (word_chars + 110)))": 0.04,
    "asin(sqrt(n_dup_lines / (n_lines + 2)))": 0.2,
    "asin(sqrt(n_repeat_words / (n_words + 20)))": 0.15,
}
REPORT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

FIXED_RULES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
        unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS phrase
    FROM split
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS r(step) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text statistics, Mahalanobis distance and `kept` flag for every document."""
    return apply_quality_rules(read_corpus(spark, data_dir))


def apply_quality_rules(
    docs: DataFrame, false_positive_rate: float = FALSE_POSITIVE_RATE
) -> DataFrame:
    """Return `doc_id`, the `REPORT_COLUMNS`, `kept` and `distance` for each row of `docs`.

    `base_failed` flags texts with fewer than 10 words or over 20% of their words in repeated
    n-grams. Any other text is kept unless the Mahalanobis distance of its `STATISTICS` exceeds the
    threshold under the robust estimate for its `lang` and `source`. All rows are used to fit that
    estimate, and small groups are shrunk towards the pooled estimate.

    A null text has no words, so it fails. A null language or source is treated as its own value.
    Duplicate rows produce duplicate results, identical texts in a group are classified the same
    way, and ids are unconstrained.
    """
    return _classify_documents(docs, false_positive_rate).drop("row_key")


def drop_outliers(
    docs: DataFrame, false_positive_rate: float = FALSE_POSITIVE_RATE
) -> DataFrame:
    """Drop the rows that `apply_quality_rules` rejects, preserving all columns."""
    rejected = materialize(
        _classify_documents(docs, false_positive_rate)
        .filter("not kept")
        .select(*ROW_KEY_COLUMNS)
    )
    return drop_reported_rows(docs, rejected)


def _classify_documents(docs: DataFrame, false_positive_rate: float) -> DataFrame:
    group_key = F.xxhash64(F.to_json(F.struct("lang", "source"))).alias("grp")
    with_counts = select_keyed_texts(docs, group_key).withColumn(
        "counts", text_statistics(F.col("text"))
    )
    scaled_stats = (
        F.expr(f"{statistic} / {scale}d") for statistic, scale in STATISTICS.items()
    )
    features = materialize(
        with_counts.select(*ROW_KEY_COLUMNS, "grp", "counts.*")
        .withColumn("base_failed", F.expr(f"{TOO_SHORT} or {TOO_REPETITIVE}"))
        .select(
            *ROW_KEY_COLUMNS,
            "grp",
            *REPORT_COLUMNS,
            F.array(*scaled_stats).alias("vector"),
        )
    )
    max_distance = math.sqrt(
        chi_square_quantile(1 - false_positive_rate, len(STATISTICS))
    )
    is_kept = ~F.col("base_failed") & (F.col("distance") <= max_distance)
    with_distances = with_robust_distances(features, len(STATISTICS))
    return with_distances.select(
        *ROW_KEY_COLUMNS, *REPORT_COLUMNS, is_kept.alias("kept"), "distance"
    )
