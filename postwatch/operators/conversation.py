"""Reply and repost links: latency, known originals, repost totals, threads.

The links are id references followed as equi-joins. Two kinds of hot keys are
expected: most posts are not replies (a null `reply_id`), and one viral post
can draw a large share of all replies or reposts. Rows without a link are
kept out of the join's key space entirely, and both sides of the join are
shuffled for it alone, so that adaptive execution can split any partition a hot
parent makes too large.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.functions.timefmt import seconds_between


def known_posts(*sources: DataFrame) -> DataFrame:
    """`(user_id, tweet_id, created_at)` of every known post, from any number
    of post tables (on-topic posts of the stream, the stored table)."""
    out = None
    for s in sources:
        part = s.select("user_id", "tweet_id", "created_at")
        out = part if out is None else out.unionByName(part)
    return out


def parent_times(known: DataFrame) -> DataFrame:
    """`(parent_id, parent_created_at)`: earliest creation time per id."""
    return known.groupBy(F.col("tweet_id").alias("parent_id")).agg(
        F.min("created_at").alias("parent_created_at")
    )


def created_between(known: DataFrame, replies: DataFrame, lookback_seconds: int) -> DataFrame:
    """All copies of the known posts that some reply may answer within the look-back.

    A post counts as created at its earliest copy, which may lie before the
    look-back. So creation times in range only choose the ids."""
    first, last = replies.agg(F.min("created_at"), F.max("created_at")).first()
    if first is None:
        return known.limit(0)
    floor = first - dt.timedelta(seconds=lookback_seconds)
    ids = known.where(F.col("created_at").between(F.lit(floor), F.lit(last))).select("tweet_id")
    return known.join(ids, "tweet_id", "left_semi")


def response_times(
    posts: DataFrame,
    known: DataFrame,
    lookback_seconds: int | None = None,
) -> DataFrame:
    """Add `response_seconds` to each post: its creation time minus that of
    the known post it replies to (earliest copy), in whole seconds.

    Null when `reply_id` is null or names no known post. With
    `lookback_seconds`, a parent counts only if created at most that long
    before the reply and not after it.

    Only replies enter the join; other posts bypass it and are unioned back,
    so the mass of non-replies never lands on one null-key partition.
    """
    replies = posts.where(F.col("reply_id").isNotNull())
    if lookback_seconds is not None:
        known = created_between(known, replies, lookback_seconds)
    # Fresh from the aggregate, parents would already be dealt by id, and Spark splits
    # no partition that a join shares with an aggregate. They are narrow rows; dealing
    # them by time first makes the join shuffle them again.
    parents = parent_times(known).repartition("parent_created_at")
    others = posts.where(F.col("reply_id").isNull()).withColumn(
        "response_seconds", F.lit(None).cast("long")
    )
    joined = replies.join(parents, replies["reply_id"] == parents["parent_id"], "left")
    seconds = seconds_between(F.col("created_at"), F.col("parent_created_at"))
    if lookback_seconds is not None:
        seconds = F.when((seconds >= 0) & (seconds <= lookback_seconds), seconds)
    matched = joined.withColumn("response_seconds", seconds.cast("long")).drop("parent_id", "parent_created_at")
    return matched.unionByName(others)


def reposts_of_known_posts(reposts: DataFrame, known: DataFrame) -> DataFrame:
    """Reposts whose original id is a known post id (author not compared)."""
    ids = known.select(F.col("tweet_id").alias("_known_id"))
    return reposts.join(ids, reposts["retweeted_id"] == ids["_known_id"], "left_semi")


def orphan_reposts(reposts: DataFrame, known: DataFrame) -> DataFrame:
    """Reposts whose original is unknown or missing; they make no post row."""
    ids = known.select(F.col("tweet_id").alias("_known_id"))
    return reposts.join(ids, reposts["retweeted_id"] == ids["_known_id"], "left_anti")


def latest_repost_totals(reposts: DataFrame) -> DataFrame:
    """`(user_id, tweet_id, retweet_count, last_at, last_id)` per original:
    the total carried by its latest repost, by (created_at, tweet_id).

    A partial aggregate per task keeps a viral original from piling up in one
    reducer. The result is itself mergeable: the latest of latests is the
    latest.
    """
    order = F.struct(F.col("created_at"), F.col("tweet_id"))
    return (
        reposts.where(F.col("retweeted_count").isNotNull() & F.col("retweeted_id").isNotNull())
        .groupBy(F.col("retweeted_user_id").alias("user_id"), F.col("retweeted_id").alias("tweet_id"))
        .agg(F.max_by(F.struct("retweeted_count", "created_at", "tweet_id"), order).alias("_last"))
        .select(
            "user_id",
            "tweet_id",
            F.col("_last.retweeted_count").alias("retweet_count"),
            F.col("_last.created_at").alias("last_at"),
            F.col("_last.tweet_id").alias("last_id"),
        )
    )


def merge_repost_totals(partials: DataFrame) -> DataFrame:
    """Combine `latest_repost_totals` outputs (for instance one per batch)."""
    order = F.struct(F.col("last_at"), F.col("last_id"))
    return (
        partials.groupBy("user_id", "tweet_id")
        .agg(F.max_by(F.struct("retweet_count", "last_at", "last_id"), order).alias("_last"))
        .select(
            "user_id",
            "tweet_id",
            F.col("_last.retweet_count").alias("retweet_count"),
            F.col("_last.last_at").alias("last_at"),
            F.col("_last.last_id").alias("last_id"),
        )
    )


def refresh_repost_counts(totals: DataFrame, known: DataFrame) -> DataFrame:
    """`(user_id, tweet_id, retweet_count)` for known posts with a repost.

    The latest repost's total replaces the count; it never adds, so a lower
    later total wins. Originals that are not known make no row.
    """
    keys = known.select("user_id", "tweet_id").distinct()
    return totals.join(keys, ["user_id", "tweet_id"], "left_semi").select("user_id", "tweet_id", "retweet_count")


def reply_threads(posts: DataFrame) -> DataFrame:
    """`(tweet_id, root_id, depth)` for each distinct post id.

    A post's parent is its smallest positive `reply_id` that is itself a
    post. Roots have no parent (replies to unknown statuses are roots).
    Ancestors are found by pointer doubling: each round every unfinished node
    jumps to its ancestor's ancestor, so a chain of length L needs about
    log2(L) joins. While any unfinished node has a path to a root, each round
    finishes at least one node; a round that finishes none proves the rest are
    on, or lead into, a cycle, and they get null root and depth. Each round's
    pointers are checkpointed to cut the lineage.
    """
    nodes = posts.select("tweet_id").distinct()
    links = (
        posts.where(F.col("reply_id") > 0)
        .join(nodes.select(F.col("tweet_id").alias("reply_id")), "reply_id", "left_semi")
        .groupBy("tweet_id")
        .agg(F.min("reply_id").alias("parent"))
    )
    graph = nodes.join(links, "tweet_id", "left").checkpoint(eager=True)
    roots = graph.where(F.col("parent").isNull()).select("tweet_id")
    root_ids = roots.select(F.col("tweet_id").alias("anc"))
    # Pointer state of every non-root node: current ancestor and links covered.
    pointers = graph.where(F.col("parent").isNotNull()).select(
        "tweet_id", F.col("parent").alias("anc"), F.lit(1).alias("dist")
    )
    previous_open = None
    while True:
        finished = pointers.join(root_ids, "anc", "left_semi")
        open_ = pointers.join(root_ids, "anc", "left_anti")
        n_open = open_.count()
        if n_open == 0 or n_open == previous_open:
            break
        step = pointers.select(
            F.col("tweet_id").alias("anc"), F.col("anc").alias("next_anc"), F.col("dist").alias("step")
        )
        jumped = open_.join(step, "anc", "left").select(
            "tweet_id",
            F.coalesce("next_anc", "anc").alias("anc"),
            (F.col("dist") + F.coalesce("step", F.lit(0))).alias("dist"),
        )
        pointers = finished.unionByName(jumped).checkpoint(eager=True)
        previous_open = n_open
    resolved = finished.select("tweet_id", F.col("anc").alias("root_id"), F.col("dist").alias("depth"))
    cyclic = open_.select(
        "tweet_id", F.lit(None).cast("long").alias("root_id"), F.lit(None).cast("int").alias("depth")
    )
    return (
        roots.select("tweet_id", F.col("tweet_id").alias("root_id"), F.lit(0).alias("depth"))
        .unionByName(resolved)
        .unionByName(cyclic)
        .select("tweet_id", F.col("root_id").cast("long"), F.col("depth").cast("int"))
    )
