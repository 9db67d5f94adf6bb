"""Per-feed lateness metrics: arrival delay, out-of-order lag and redelivery interval."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.operators.ordered import with_window_columns
from haulsight.operators.reshape import union_all
from haulsight.schemas import FEEDS
from haulsight.session import materialise
from haulsight.sources.tables import (
    Sources,
    read_sources,
    read_table,
    get_session,
    create_local_dataframe,
)

MEASURES = {
    "delay": "first - recorded",
    "disorder": "highest_recorded - recorded",
    "resend": "nullif(last - first, 0)",
}
PERCENTILES = (50, 95, 99)


def _micros(timestamp_sql: str) -> str:
    return f"timestampdiff(microsecond, timestamp_ntz'1970-01-01', {timestamp_sql})"


def _message_times(
    feed: str, messages_df: DataFrame, receipts_df: DataFrame
) -> DataFrame:
    """Return each message's event time and first and last arrival times, in epoch microseconds."""
    combined_df = messages_df.select("message_id", "recorded_at").unionByName(
        receipts_df, True
    )
    times_df = combined_df.groupBy(F.lit(feed).alias("feed"), "message_id").agg(
        F.expr(f"{_micros('min(recorded_at)')} as recorded"),
        F.expr(f"{_micros('min(arrived_at)')} as first"),
        F.expr(f"{_micros('max(arrived_at)')} as last"),
    )
    return times_df.filter("recorded is not null")


def measure_lateness(feeds: Sources, receipts: Sources) -> DataFrame:
    """Compute exact percentiles of three lateness metrics per feed, in whole seconds.

    `delay` is the interval from event time to first arrival. `resend` is the interval from first
    to last arrival, for redelivered messages. `disorder` is how far a message's event time lags
    the maximum event time among messages that arrived no later than it did. Messages with no
    arrival time are counted only in `untimed`.
    """
    times_df = materialise(
        union_all(_message_times(feed, feeds[feed], receipts[feed]) for feed in feeds)
    )
    # Break arrival ties by descending event time so tied messages share the same running maximum.
    order_by = ["first", "-recorded", "message_id"]
    timed_df = with_window_columns(
        times_df.filter("first is not null"), ["feed"], order_by, maxima=["recorded"]
    )
    stack_args = ", ".join(f"'{measure}', {sql}" for measure, sql in MEASURES.items())
    histogram_df = (
        timed_df.selectExpr(
            "feed", f"stack({len(MEASURES)}, {stack_args}) as (measure, span)"
        )
        .filter("span is not null")
        .groupBy(
            "feed",
            "measure",
            F.expr("(span - pmod(span, 1000000)) div 1000000 as seconds"),
        )
        .count()
    )
    percentile_template = (
        "min(if(100 * count_so_far >= {0} * count_total, seconds, null)) as p{0}"
    )
    stats_df = (
        with_window_columns(
            materialise(histogram_df), ["feed", "measure"], ["seconds"], sums=["count"]
        )
        .groupBy("feed", "measure")
        .agg(
            F.expr("sum(count) as messages"),
            *(
                F.expr(percentile_template.format(percentile))
                for percentile in PERCENTILES
            ),
            F.expr("max(seconds) as max_seconds"),
        )
    )
    untimed_df = times_df.groupBy("feed").agg(
        F.expr("count_if(first is null) as untimed")
    )
    feed_measures = [(feed, measure) for feed in feeds for measure in MEASURES]
    return (
        create_local_dataframe(
            get_session(feeds), feed_measures, "feed string, measure string"
        )
        .join(stats_df, ["feed", "measure"], "left")
        .join(untimed_df, "feed", "left")
        .fillna(0, ["messages", "untimed"])
        .select("feed", "measure", "messages", "untimed", *stats_df.columns[3:])
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message lateness and redelivery intervals to help tune state retention."""
    feeds = read_sources(spark, data_dir, *FEEDS.values())
    receipts = {feed: read_table(spark, data_dir, f"{feed}_arrivals") for feed in feeds}
    return measure_lateness(feeds, receipts)
