"""Reply latency reports over enriched posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.functions.timefmt import utc_day

DAY_SECONDS = 86_400


def matched_replies(enriched: DataFrame) -> DataFrame:
    """Replies with a latency, each `(user_id, tweet_id)` once (the latest
    delivery's values)."""
    order = F.col("received_at")
    return (
        enriched.where(F.col("response_seconds").isNotNull())
        .groupBy("user_id", "tweet_id")
        .agg(
            F.max_by("created_at", order).alias("created_at"),
            F.max_by("response_seconds", order).alias("response_seconds"),
        )
    )


def reply_latency_summary(replies: DataFrame) -> DataFrame:
    """Per replying account and UTC day: replies, mean, max, over a day."""
    secs = F.col("response_seconds")
    return replies.groupBy("user_id", utc_day(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("replies"),
        F.avg(secs).alias("mean_seconds"),
        F.max(secs).alias("max_seconds"),
        F.count_if(secs >= DAY_SECONDS).alias("over_day"),
    )


def reply_latency_percentiles(replies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: replies and the approximate 50th, 90th, 99th percentile.

    Quantile sketches (Greenwald-Khanna) merge per task, so a day's state is
    bounded by `accuracy` rather than by its number of replies; rank error is
    at most n / `accuracy`, and small days are answered exactly.
    """
    q = F.percentile_approx("response_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        replies.groupBy(utc_day(F.col("created_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("replies"), q.alias("_q"))
        .select(
            "day",
            "replies",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )
