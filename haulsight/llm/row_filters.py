"""Filter the corpus against a report on some of its rows, without shuffling unaffected texts.

A size-bounded Bloom filter rules out most rows, and only the remaining candidates are joined with
the report. A report too large for the filter sends more rows to the join but gives the same result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.llm.bloom import build_distributed_bloom_filter, probe_bloom_filter
from haulsight.llm.corpus import row_join_condition, row_key


def might_be_in_report(keys: Column, report: DataFrame) -> Column:
    """Return true for every `row_key` in the materialized report, and for a few false positives."""
    bloom_filter = build_distributed_bloom_filter(report.selectExpr("row_key as hash"))
    broadcast_filter = report.sparkSession.sparkContext.broadcast(bloom_filter)

    @F.arrow_udf("boolean")
    def passes_filter(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[
            probe_bloom_filter(
                broadcast_filter.value, hashes.to_numpy().view(np.uint64)
            )
        ] = True
        return pa.array(mask)

    return passes_filter(keys)


def drop_reported_rows(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Drop the rows of `docs` listed in a materialized report, preserving all columns."""
    is_candidate = might_be_in_report(row_key(docs), report)
    false_positives = docs.filter(is_candidate).join(
        report, row_join_condition(docs, report), "left_anti"
    )
    return docs.filter(~is_candidate).union(false_positives)
