"""The post record: enrichment, merging into the post table, lookups.

The post table is keyed by `(user_id, tweet_id)`; the latest write per key
wins. Merging is one aggregation: stored and incoming rows are unioned and
each key keeps the row with the highest (source, received_at, batch) order.
The aggregate is partial per task, so a key written very often never sends
all its versions to one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.functions.timefmt import format_hms
from postwatch.operators.conversation import response_times
from postwatch.operators.sentiment import sentiment_columns
from postwatch.schema import ENRICHED_COLUMNS, POST_COLUMNS, SNAPSHOT_COLUMNS
from postwatch.sources.lexicon import Lexicon


def enrich_posts(
    posts: DataFrame, lexicon: Lexicon, known: DataFrame, lookback_seconds: int | None = None, wrap_days: bool = False
) -> DataFrame:
    """The stored record for each post: source fields, entity lists, reply
    latency against `known` posts, and word-list sentiment. `received_at` is
    carried to order competing writes."""
    _, sentiment = sentiment_columns(F.col("body"), lexicon)
    timed = response_times(posts, known, lookback_seconds)
    return timed.select(
        "tweet_id",
        "user_id",
        "body",
        "user_screen_name",
        "lang",
        "created_at",
        "favorite_count",
        "retweet_count",
        "reply_id",
        "response_seconds",
        format_hms(F.col("response_seconds"), wrap_days).alias("response_time"),
        "user_mentions",
        "hashtags",
        "urls",
        sentiment.alias("sentiment"),
        "received_at",
    ).select(*ENRICHED_COLUMNS)


def merge_posts(stored: DataFrame | None, incoming: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """One row per key found in either table; the latest incoming row wins.

    `incoming` rows carry `received_at` and may carry `batch_id`; a key with
    no incoming row keeps its stored row unchanged. Rewriting the same
    incoming rows changes nothing. With `keep_arrival` the result has
    `received_at`, and a stored table that has it competes by arrival too, so a
    folded table doesn't lose to an older delivery that comes later.
    """
    order_cols = [F.lit(1).alias("_src"), F.col("received_at").alias("_at")]
    batch = F.col("batch_id").cast("long") if "batch_id" in incoming.columns else F.lit(0).cast("long")
    new = incoming.select(*POST_COLUMNS, *order_cols, batch.alias("_batch"))
    parts = new
    if stored is not None:
        arrival = F.col("received_at") if "received_at" in stored.columns else F.lit(None).cast("timestamp")
        old = stored.select(
            *POST_COLUMNS,
            F.when(arrival.isNotNull(), 1).otherwise(0).alias("_src"),
            arrival.alias("_at"),
            F.lit(None).cast("long").alias("_batch"),
        )
        parts = old.unionByName(new)
    value = F.struct(*[F.col(c) for c in POST_COLUMNS if c not in ("user_id", "tweet_id")])
    order = F.struct("_src", "_at", "_batch")
    return (
        parts.groupBy("user_id", "tweet_id")
        .agg(F.max_by(value, order).alias("_row"), F.max(order)["_at"].alias("received_at"))
        .select("user_id", "tweet_id", "_row.*", "received_at")
        .select(*POST_COLUMNS, *["received_at"] * keep_arrival)
    )


def apply_repost_counts(table: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Replace `retweet_count` wherever a refreshed total exists for the key."""
    fresh = refreshed.select("user_id", "tweet_id", F.col("retweet_count").alias("_fresh"))
    return (
        table.join(fresh, ["user_id", "tweet_id"], "left")
        .withColumn("retweet_count", F.coalesce(F.col("_fresh"), F.col("retweet_count")))
        .drop("_fresh")
    )


def snapshot_columns(table: DataFrame) -> DataFrame:
    return table.select(*SNAPSHOT_COLUMNS)


def find_posts(posts: DataFrame, author: str | None = None, sentiment: str | None = None, ids=None) -> DataFrame:
    """Stored posts by author screen name, sentiment and/or ids.

    Conditions are exact; a `None` parameter sets no condition. The
    predicates reach the Parquet scan as pushed filters.
    """
    out = posts
    if author is not None:
        out = out.where(F.col("user_screen_name") == author)
    if sentiment is not None:
        out = out.where(F.col("sentiment") == sentiment)
    if ids is not None:
        out = out.where(F.col("tweet_id").isin(list(ids)))
    return out


def author_sentiment_summary(table: DataFrame) -> DataFrame:
    """Per author: posts, sentiment counts, unscored, latest screen name."""
    s = F.col("sentiment")
    return table.groupBy("user_id").agg(
        F.max_by("user_screen_name", F.struct("created_at", "tweet_id")).alias("screen_name"),
        F.count(F.lit(1)).alias("posts"),
        F.count_if(s == "POSITIVE").alias("positive"),
        F.count_if(s == "NEUTRAL").alias("neutral"),
        F.count_if(s == "NEGATIVE").alias("negative"),
        F.count_if(s.isNull() | ~s.isin("POSITIVE", "NEUTRAL", "NEGATIVE")).alias("unscored"),
    )


def repair_stored_posts(stored: DataFrame) -> DataFrame:
    """Legacy store rows in current conventions.

    Placeholder values go (`reply_id <= 0` becomes null, `[""]` becomes
    `[]`); latency is recomputed against the store itself in whole seconds and
    rendered in total hours, keeping the stored text where no parent exists.
    """
    reply = F.when(F.col("reply_id") > 0, F.col("reply_id"))
    cleaned = stored.select(
        *[c for c in stored.columns if c not in ("reply_id", "user_mentions", "hashtags", "urls")],
        reply.alias("reply_id"),
        *[F.array_remove(F.col(c), "").alias(c) for c in ("user_mentions", "hashtags", "urls")],
    )
    timed = response_times(cleaned, stored.select("user_id", "tweet_id", "created_at"))
    return timed.withColumn(
        "response_time",
        F.coalesce(format_hms(F.col("response_seconds")), F.col("response_time")),
    )
