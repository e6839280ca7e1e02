"""Plan shapes: no Python UDFs, no cartesian products, pushed-down scans,
and the laws that relate one job's output to another's."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import data_dir
from postwatch.plans import jobs

FOLDER = "sf0.001"
PLANNED = [
    "read_statuses", "on_topic_statuses", "lexicon_sentiment", "post_volume", "sentiment_by_minute",
    "hashtag_window_counts", "top_hashtags", "trend_maps", "heavy_hitter_hashtags", "enrich_posts",
    "refresh_repost_counts", "reposts_of_known_posts", "reply_latency_summary", "score_batch",
    "distinct_authors_per_minute", "reply_latency_percentiles",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_or_cartesian_product(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir(FOLDER)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_lookup_filters_reach_the_scan(spark):
    text = plan(jobs.find_posts(spark, data_dir(FOLDER)))
    assert "PushedFilters: [IsNotNull(user_screen_name), IsNotNull(sentiment), EqualTo(user_screen_name,Velora_aide)" in text


def test_volume_reads_only_needed_columns(spark):
    text = plan(jobs.post_volume(spark, data_dir(FOLDER)))
    schema = text[text.index("ReadSchema:"):].split("\n")[0]
    assert "entities" not in schema and "favorite_count" not in schema


def test_top_k_is_limited_per_partition(spark):
    text = plan(jobs.top_hashtags(spark, data_dir(FOLDER)))
    assert "WindowGroupLimit" in text


def test_filter_laws(spark):
    folder = data_dir(FOLDER)
    raw = {r["tweet_id"] for r in jobs.drop_off_topic(spark, folder).collect()}
    norm = {r["tweet_id"] for r in jobs.drop_off_topic_normalized(spark, folder).collect()}
    assert norm <= raw
    assert jobs.explode_hashtags_normalized(spark, folder).count() <= jobs.explode_hashtags(spark, folder).count()


def test_sentiment_minutes_add_up_to_volume(spark):
    folder = data_dir(FOLDER)
    by_sentiment = jobs.sentiment_by_minute(spark, folder).groupBy("date").agg(F.sum("count").alias("n"))
    volume = {r["date"]: r["count"] for r in jobs.post_volume(spark, folder).collect()}
    assert {r["date"]: r["n"] for r in by_sentiment.collect()} == volume


def test_known_and_orphan_reposts_partition_the_reposts(spark):
    folder = data_dir(FOLDER)
    known = jobs.reposts_of_known_posts(spark, folder).count()
    orphans = jobs.orphan_reposts(spark, folder).count()
    reposts = jobs.on_topic_statuses(spark, folder).where("is_retweet").count()
    assert known + orphans == reposts


def test_author_counts_add_up(spark):
    rows = jobs.author_sentiment_summary(spark, data_dir(FOLDER)).collect()
    assert rows and all(r["posts"] == r["positive"] + r["neutral"] + r["negative"] + r["unscored"] for r in rows)


def test_percentiles_exact_for_small_days(spark):
    folder = data_dir("sf0.01")
    from postwatch.operators import latency
    from postwatch.plans.inputs import Inputs
    from postwatch.operators.posts import enrich_posts

    inputs = Inputs(spark, folder)
    replies = latency.matched_replies(enrich_posts(inputs.posts(), inputs.lexicon, inputs.known()))
    days = {}
    for r in replies.withColumn("day", F.to_date("created_at")).collect():
        days.setdefault(r["day"], []).append(r["response_seconds"])
    got = {r["day"]: r for r in latency.reply_latency_percentiles(replies).collect()}
    for day, values in days.items():
        values.sort()
        n = len(values)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[day][col]
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert v in values
            assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_lowercased_bodies_score_the_same_when_folded(spark):
    from builders import LEXICON, status, statuses
    from postwatch.operators.sentiment import lexicon_sentiment

    bodies = ["Merci SUPER :D", "PANNE nul", "Top Top :(", "J'AI HEUREUX"]
    a = statuses(spark, [status(i, b) for i, b in enumerate(bodies)])
    b = statuses(spark, [status(i, b.lower()) for i, b in enumerate(bodies)])
    score = lambda df: sorted((r["tweet_id"], r["score"]) for r in lexicon_sentiment(df, LEXICON, fold=True).collect())
    assert score(a) == score(b)


def test_percentiles_exact_when_few_replies(spark):
    import datetime as dt
    import math
    import random

    from postwatch.operators.latency import reply_latency_percentiles

    rng = random.Random(11)
    rows, days = [], {}
    for d in range(6):
        n = rng.randint(1, 100)
        day = dt.datetime(2026, 3, 2 + d, 12, 0, 0)
        values = [rng.choice([rng.randint(-50, 90000), 60, 60, 3600]) for _ in range(n)]
        days[day.date()] = sorted(values)
        rows += [(day, v) for v in values]
    replies = spark.createDataFrame(rows, "created_at timestamp, response_seconds long")
    got = {r["day"]: r for r in reply_latency_percentiles(replies).collect()}
    for day, values in days.items():
        n = len(values)
        assert got[day]["replies"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want = next(v for v in values if sum(1 for x in values if x <= v) >= math.ceil(p * n))
            assert got[day][col] == want, (day, col)
