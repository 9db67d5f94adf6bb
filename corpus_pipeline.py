"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory with the `documents`,
`labels` and `benchmark` tables, and processes all rows of `docs`. All stages except the last
preserve the input columns, including extra ones, and all of them accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from haulsight.llm.corpus import read_corpus, materialize
from haulsight.llm.decontamination import decontaminate
from haulsight.llm.jaccard_join import drop_near_duplicates
from haulsight.llm.perplexity_filter import drop_low_quality, read_trusted_ids
from haulsight.llm.secret_scan import redact_secrets
from haulsight.llm.tokenization import tokenize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity for their language under a model of trusted documents.

    Null or empty text is scored on its end token. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs, read_trusted_ids(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    Texts without words never match other documents. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item; keep null and empty texts."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars`, keeping all rows and nulls."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize into `doc_id`, `ids`, `n_tokens` and `decoded`; null text yields only the EOS id."""
    return tokenize(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
