"""Per-minute volume of on-topic posts.

Each aggregate is keyed by a UTC minute computed from epoch seconds; Spark
combines partial counts map-side, so only one row per (task, minute) crosses
the shuffle however skewed the minutes are (an outage burst, say).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.functions.timefmt import to_minute, utc_day


def post_volume(posts: DataFrame) -> DataFrame:
    """`(date, count)`: posts per minute of creation; empty minutes omitted."""
    return posts.groupBy(to_minute(F.col("created_at")).alias("date")).agg(F.count(F.lit(1)).alias("count"))


def sentiment_by_minute(posts: DataFrame) -> DataFrame:
    """`(date, sentiment, count)` for posts carrying a `sentiment` column."""
    return posts.groupBy(to_minute(F.col("created_at")).alias("date"), "sentiment").agg(
        F.count(F.lit(1)).alias("count")
    )


def distinct_authors_per_minute(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """`(date, exact_posts, authors)`: authors estimated with HyperLogLog++.

    The sketch is mergeable, so the estimate costs one partial aggregate per
    task and a fixed-size state per minute. `rsd` is the target relative
    standard deviation.
    """
    return posts.groupBy(to_minute(F.col("created_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("exact_posts"),
        F.approx_count_distinct("user_id", rsd).alias("authors"),
    )


def author_sketches(statuses: DataFrame, log_size: int = 12) -> DataFrame:
    """`(date, authors)`: a mergeable sketch of each minute's distinct authors.

    A HyperLogLog sketch takes at most `2 ** log_size` bytes or so, however many
    authors it has seen, and is off by about 1.6 % at the default size.
    """
    known = statuses.where("created_at IS NOT NULL AND user_id IS NOT NULL")
    return known.groupBy(to_minute(F.col("created_at")).alias("date")).agg(
        F.hll_sketch_agg("user_id", F.lit(log_size)).alias("authors")
    )


def merged_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """One sketch for each key, of the authors in any of its sketches."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("authors").alias("authors"))


def authors_per_period(sketches: DataFrame) -> DataFrame:
    """`(period, start, authors)`: estimated distinct authors of every UTC hour, day and week (from Monday).

    Reads minute sketches only. An author active in several minutes counts once.
    """
    seconds, day = F.unix_seconds("date"), 86_400
    # The epoch began on a Thursday, three days after a Monday.
    starts = {"hour": (3600, 0), "day": (day, 0), "week": (7 * day, 3 * day)}
    periods = [
        F.struct(
            F.lit(name).alias("period"),
            F.timestamp_seconds(F.floor((seconds + shift) / length) * length - shift).alias("start"),
        )
        for name, (length, shift) in starts.items()
    ]
    rows = sketches.select(F.explode(F.array(*periods)).alias("p"), "authors").select("p.*", "authors")
    return merged_sketches(rows, "period", "start").withColumn("authors", F.hll_sketch_estimate("authors"))


def sentiment_shift_alerts(
    by_minute: DataFrame,
    window_minutes: int = 60,
    min_posts: int = 5,
    jump: float = 0.2,
) -> DataFrame:
    """Minutes whose negative share rises `jump` above the trailing window's.

    `by_minute` is `(date, sentiment, count)`. The baseline of a minute is
    the negative share over the `window_minutes` minutes before it (empty
    minutes count as nothing). A minute alerts when it has at least
    `min_posts` posts, its baseline has at least one post, and its negative
    share is at least the baseline share plus `jump`.

    The baseline is built by shifting each minute's counts forward to the
    minutes whose window holds it and summing there: a join of the
    per-minute table with itself on the shifted minute, never a global
    ordered window.
    """
    minutes = by_minute.groupBy("date").agg(
        F.sum("count").alias("posts"),
        F.sum(F.when(F.col("sentiment") == "NEGATIVE", F.col("count")).otherwise(0)).alias("negative"),
    )
    shifted = minutes.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.lit(window_minutes)),
                lambda k: F.timestamp_seconds(F.unix_seconds("date") + k * 60),
            )
        ).alias("date"),
        F.col("posts").alias("p"),
        F.col("negative").alias("n"),
    )
    baseline = shifted.groupBy("date").agg(F.sum("p").alias("base_posts"), F.sum("n").alias("base_negative"))
    # Whole numbers, so that a rise of exactly the jump counts.
    rise = F.col("negative") * F.col("base_posts") - F.col("base_negative") * F.col("posts")
    rises = rise * 100 >= F.col("posts") * F.col("base_posts") * round(jump * 100)
    share = F.col("negative") / F.col("posts")
    base_share = F.col("base_negative") / F.col("base_posts")
    return (
        minutes.join(baseline, "date")
        .where((F.col("posts") >= min_posts) & (F.col("base_posts") > 0) & rises)
        .select(
            "date",
            F.col("posts").cast("long").alias("posts"),
            F.col("negative").cast("long").alias("negative"),
            share.alias("negative_share"),
            base_share.alias("baseline_share"),
        )
    )


def top_authors_per_day(posts: DataFrame, k: int = 10) -> DataFrame:
    """`(day, rank, user_id, posts, replies)`: the `k` most active authors of
    each UTC day, by posts then replies descending, then smaller user id.

    Counts are partial per task; the ranking window is partitioned by day and
    Spark keeps only the top `k` per day in each task before the shuffle.
    """
    from pyspark.sql import Window

    per_author = posts.groupBy(utc_day(F.col("created_at")).alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count("reply_id").alias("replies")
    )
    w = Window.partitionBy("day").orderBy(F.col("posts").desc(), F.col("replies").desc(), F.col("user_id").asc())
    return (
        per_author.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), "user_id", F.col("posts").cast("long"), F.col("replies").cast("long"))
    )
