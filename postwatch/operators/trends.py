"""Hashtag trends: tokens, sliding window counts, per-minute top k, maps.

Hashtags are the raw space tokens of the body that start with `#`, exactly as
written; the entity lists are not used.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwatch.functions.text import TRAILING_PUNCTUATION, hashtag_tokens
from postwatch.functions.timefmt import floor_seconds, to_minute, utc_day
from postwatch.session import shared_root


def explode_hashtags(statuses: DataFrame, normalize: bool = False) -> DataFrame:
    """`(tweet_id, created_at, hashtag)`: one row per hashtag token.

    With `normalize`, each tag is lower-cased and stripped of trailing
    punctuation after the `#`; a tag left as a bare `#` gives no row.
    """
    rows = statuses.select(
        "tweet_id", "created_at", F.explode(hashtag_tokens(F.col("body"))).alias("hashtag")
    )
    if normalize:
        rows = rows.withColumn(
            "hashtag",
            F.concat(F.lit("#"), F.regexp_replace(F.lower(F.substring("hashtag", 2, 1 << 30)), TRAILING_PUNCTUATION, "")),
        ).where(F.col("hashtag") != "#")
    return rows


def _seconds(interval: str) -> int:
    amount, unit = interval.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(amount) * scale


def hashtag_window_counts(tags: DataFrame, size: str = "60 seconds", slide: str = "5 seconds") -> DataFrame:
    """`(start, end, hashtag, count)` over sliding windows `[start, end)`.

    Tags are counted once per slide-long pane first, then each pane's count
    is added to the `size / slide` windows covering it, so rows are never
    replicated per window before the shuffle.
    """
    size_s, slide_s = _seconds(size), _seconds(slide)
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    panes = tags.groupBy(floor_seconds(F.col("created_at"), slide_s).alias("pane"), "hashtag").agg(
        F.count(F.lit(1)).alias("n")
    )
    offsets = F.sequence(F.lit(0), F.lit(size_s // slide_s - 1))
    expanded = panes.select(
        "hashtag",
        "n",
        F.explode(F.transform(offsets, lambda k: F.unix_seconds("pane") - k * slide_s)).alias("start_s"),
    )
    return expanded.groupBy("start_s", "hashtag").agg(F.sum("n").alias("count")).select(
        F.timestamp_seconds("start_s").alias("start"),
        F.timestamp_seconds(F.col("start_s") + size_s).alias("end"),
        "hashtag",
        F.col("count").cast("long").alias("count"),
    )


def minute_tag_counts(tags: DataFrame) -> DataFrame:
    """`(date, hashtag, count)` per UTC minute of creation."""
    return tags.groupBy(to_minute(F.col("created_at")).alias("date"), "hashtag").agg(
        F.count(F.lit(1)).alias("count")
    )


def top_hashtags(counts: DataFrame, k: int | None = 10, key: str = "date") -> DataFrame:
    """`(date, rank, hashtag, count)`: the `k` most used tags per minute.

    Ranked by count descending, then hashtag ascending in code-point order;
    ranks start at 1 with no gaps. `k=None` keeps all. Spark limits each
    window partition before the final sort (WindowGroupLimit), so a minute's
    ranking never needs all its tags in one place beyond the top k.
    """
    w = Window.partitionBy(key).orderBy(F.col("count").desc(), F.col("hashtag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select(key, F.col("rank").cast("int").alias("rank"), "hashtag", F.col("count").cast("long"))


def trend_maps(ranked: DataFrame, key: str = "date") -> DataFrame:
    """`(date, hashtags)`: each minute's kept tags packed as tag -> count."""
    return ranked.groupBy(key).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("hashtag"), F.col("count").cast("int")))
        ).alias("hashtags")
    )


def heavy_hitter_hashtags(tags: DataFrame, share: float = 0.01) -> DataFrame:
    """`(day, hashtag, count_estimate)`: tags holding at least `share` of a
    UTC day's tag uses.

    Counts are exact: per (day, tag) partial counts are combined map-side and
    the per-day totals are a second, tiny aggregate joined back by day.
    """
    per_tag = tags.groupBy(utc_day(F.col("created_at")).alias("day"), "hashtag").agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = per_tag.groupBy("day").agg(F.sum("n").alias("total"))
    return (
        per_tag.join(totals, "day")
        .where(F.col("n") >= F.col("total") * share)
        .select("day", "hashtag", F.col("n").cast("long").alias("count_estimate"))
    )


def hashtag_first_seen(tags: DataFrame, horizon_seconds: int = 3600) -> DataFrame:
    """`(hashtag, first_seen, first_hour_count, total_count)` per exact tag.

    `first_seen` is the UTC minute of the tag's first use; `first_hour_count`
    counts uses in `[first use, first use + horizon)`. Uses are first counted
    per (tag, second), so the join back to each tag's first use sees one row
    per second however popular the tag is.
    """
    per_second = tags.groupBy("hashtag", floor_seconds(F.col("created_at"), 1).alias("at")).agg(
        F.count(F.lit(1)).alias("n")
    )
    firsts = per_second.groupBy("hashtag").agg(F.min("at").alias("_first"), F.sum("n").alias("total_count"))
    early = (
        per_second.join(firsts.select("hashtag", "_first"), "hashtag")
        .where(F.unix_seconds("at") < F.unix_seconds("_first") + horizon_seconds)
        .groupBy("hashtag")
        .agg(F.sum("n").alias("first_hour_count"))
    )
    return firsts.join(early, "hashtag").select(
        "hashtag",
        to_minute(F.col("_first")).alias("first_seen"),
        F.col("first_hour_count").cast("long"),
        F.col("total_count").cast("long"),
    )


def sentiment_by_hashtag(posts: DataFrame) -> DataFrame:
    """`(day, hashtag, positive, neutral, negative)`: posts with each hashtag by
    their `sentiment`. A post counts once per hashtag, however often it repeats it."""
    tagged = posts.select(
        utc_day(F.col("created_at")).alias("day"),
        F.explode(F.array_distinct(hashtag_tokens(F.col("body")))).alias("hashtag"),
        "sentiment",
    )
    labels = ("POSITIVE", "NEUTRAL", "NEGATIVE")
    return tagged.groupBy("day", "hashtag").agg(*[F.count_if(F.col("sentiment") == s).alias(s.lower()) for s in labels])


def hashtag_bursts(tags: DataFrame) -> DataFrame:
    """`(hashtag, start, end, uses, strength)`: when each hashtag was used far more than usual.

    Only minutes in which any hashtag was used count. A minute speaks for a burst
    by `u * ln 2 - U * p`: `u` uses of the hashtag, `U` uses of all hashtags, `p` the
    hashtag's usual share. This is how much better a doubled share explains the
    minute. Bursts are the runs of minutes with the largest sum, where each
    run costs the logarithm of the number of minutes; `strength` is a run's sum.

    A post that repeats a hashtag uses it once. Rows without a creation time are left
    out. Runs are found in one pass over a hashtag's minutes, so a task holds one
    row for each minute of a hashtag, however often it was used.
    """
    shared_root(tags.sparkSession)  # sets the checkpoint folder
    minute = to_minute(F.col("created_at")).alias("minute")
    uses = tags.select("tweet_id", "hashtag", minute).where("minute IS NOT NULL").distinct()
    counted = uses.groupBy("hashtag", "minute").agg(F.count(F.lit(1)).alias("uses")).checkpoint()
    minutes = counted.groupBy("minute").agg(F.sum("uses").alias("every")).withColumn("day", utc_day(F.col("minute")))
    n, total = minutes.agg(F.count(F.lit(1)), F.sum("every")).first()
    cost, gain = math.log(max(n, 1)), math.log(2)

    # All uses up to each minute: those of earlier days, then those of the day.
    days = minutes.groupBy("day").agg(F.sum("every").alias("in_day"))
    earlier = F.sum("in_day").over(Window.orderBy("day")) - F.col("in_day")
    so_far = F.sum("every").over(Window.partitionBy("day").orderBy("minute"))
    running = minutes.join(days.select("day", earlier.alias("earlier")), "day").select(
        "minute", "every", (F.col("earlier") + so_far).alias("through")
    )
    # A run gains at most ln 2 for each use, so rare hashtags can't have one.
    shares = (
        counted.groupBy("hashtag")
        .agg((F.sum("uses") / F.lit(total or 1)).alias("share"))
        .where(F.col("share") * (total or 1) * gain >= cost * (1 - 1e-9))
    )

    def runs(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("second")
        used = rows["uses"].cumsum()
        after = used * gain - rows["through"] * rows["share"]
        before = after - rows["uses"] * gain + rows["every"] * rows["share"]
        found = rising_runs(before.tolist(), after.tolist(), cost)
        at, seen = rows["second"].tolist(), [0, *used.tolist()]
        return pd.DataFrame(
            [(rows["hashtag"].iat[0], at[a], at[b] + 60, seen[b + 1] - seen[a], rise) for a, b, rise in found],
            columns=["hashtag", "start", "end", "uses", "strength"],
        )

    return (
        counted.join(running, "minute")
        .join(shares, "hashtag")
        .select("hashtag", F.unix_seconds("minute").alias("second"), "uses", "every", "through", "share")
        .groupBy("hashtag")
        .applyInPandas(runs, "hashtag string, start long, end long, uses long, strength double")
        .withColumn("start", F.timestamp_seconds("start"))
        .withColumn("end", F.timestamp_seconds("end"))
    )


def rising_runs(before: list[float], after: list[float], cost: float) -> list[tuple[int, int, float]]:
    """`(first, last, rise)` of the runs of steps that rise most in all, when each run costs `cost`.

    Step i goes from level `before[i]` up to `after[i]`; between steps the level falls.
    A run begins at a low once the level is `cost` above it, and ends at a high
    once the level is more than `cost` below it: a smaller fall is cheaper than
    a second run.
    """
    found, first, last, low, high = [], 0, None, math.inf, 0.0
    for i, (start, end) in enumerate(zip(before, after)):
        if last is not None and high - start > cost:
            found.append((first, last, high - low))
            last, low = None, math.inf
        if last is None:
            if start < low:
                first, low = i, start
            if end - low >= cost:
                last, high = i, end
        elif end > high:
            last, high = i, end
    return found if last is None else [*found, (first, last, high - low)]
