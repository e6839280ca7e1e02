"""Edge cases of each operator on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import CONFIG, LEXICON, T0, UTC, landed, status, statuses
from postwatch.functions.timefmt import format_hms
from postwatch.functions.text import word_tokens
from postwatch.operators import conversation, filters, sentiment, trends, volume
from postwatch.operators.posts import enrich_posts, merge_posts
from postwatch.sources.lexicon import lexicon_conflicts
from postwatch.sources.statuses import quarantined_statuses


def texts(df, col="body"):
    return [r[col] for r in df.collect()]


def test_sentiment_follows_the_listed_words(spark):
    # Made up for the test: one listed word among words of no list.
    rows = [
        status(1, "la box affiche panne rouge depuis lundi matin"),
        status(2, "un technicien ponctuel, merci pour le passage"),
        status(3, "la boutique ouvre à neuf heures"),
    ]
    out = sentiment.lexicon_sentiment(statuses(spark, rows), LEXICON).orderBy("tweet_id")
    assert [r["sentiment"] for r in out.collect()] == ["NEGATIVE", "POSITIVE", "NEUTRAL"]


def test_large_word_lists_score_like_small_ones(spark):
    unused = tuple(f"mot{i}" for i in range(60_000))
    large = type(LEXICON)(positive=LEXICON.positive + unused, negative=LEXICON.negative, stop=LEXICON.stop)
    df = statuses(spark, [status(1, "merci"), status(2, "panne nul"), status(3, "rien")])
    small_rows = sentiment.lexicon_sentiment(df, LEXICON).select("tweet_id", "score").collect()
    assert sentiment.lexicon_sentiment(df, large).select("tweet_id", "score").collect() == small_rows


def test_capitalised_word_misses_and_null_is_neutral(spark):
    rows = [status(1, "Merci"), status(2, "merci nul nul"), status(3, None), status(4, "")]
    out = sentiment.lexicon_sentiment(statuses(spark, rows), LEXICON).orderBy("tweet_id")
    assert [(r["score"], r["sentiment"]) for r in out.collect()] == [
        (0, "NEUTRAL"),
        (-1, "NEGATIVE"),
        (0, "NEUTRAL"),
        (0, "NEUTRAL"),
    ]


def test_folded_sentiment_ignores_case(spark):
    rows = [status(1, "MERCI super :D"), status(2, "merci super :d")]
    lex = type(LEXICON)(positive=LEXICON.positive + (":D",), negative=LEXICON.negative, stop=LEXICON.stop)
    out = sentiment.lexicon_sentiment(statuses(spark, rows), lex, fold=True).orderBy("tweet_id")
    assert [r["score"] for r in out.collect()] == [3, 3]


def test_word_in_both_lists_and_stop_listed_word_score_zero(spark):
    lex = type(LEXICON)(positive=("grave", "pas"), negative=("grave",), stop=("pas",))
    out = sentiment.lexicon_sentiment(statuses(spark, [status(1, "grave pas")]), lex)
    assert out.first()["score"] == 0


def test_tokenize_example(spark):
    df = statuses(spark, [status(1, "J’ai :) #Top nul! https://x.example/a,b aujourd'hui qu'il")])
    toks = df.select(word_tokens(F.col("body")).alias("t")).first()["t"]
    assert toks == ["J'", "ai", ":)", "#Top", "nul", "https://x.example/a,b", "aujourd'hui", "qu'", "il"]


def test_keywords_match_whole_terms_ignoring_case(spark):
    bodies = ["VELORA, bonjour", "#Velora", "Velora’s", "@Velora_fr", "veloradrome", "velora_frx", None]
    rows = [status(i, b) for i, b in enumerate(bodies)]
    kept = filters.track_keywords(statuses(spark, rows), CONFIG.track).orderBy("tweet_id")
    assert texts(kept) == bodies[:4]


def test_blocked_terms_match_raw_tokens(spark):
    bodies = ["velora jus", "velora Jus", "velora jus,", "velora  jus", "velora\tjus", None]
    rows = [status(i, b) for i, b in enumerate(bodies)]
    kept = filters.drop_off_topic(statuses(spark, rows), CONFIG.blocked).orderBy("tweet_id")
    assert texts(kept) == ["velora Jus", "velora jus,", "velora\tjus", None]
    norm = filters.drop_off_topic(statuses(spark, rows), CONFIG.blocked, normalize=True).orderBy("tweet_id")
    assert texts(norm) == ["velora\tjus", None]


def test_language_is_exact(spark):
    rows = [status(1, lang="fr"), status(2, lang="FR"), status(3, lang=None), status(4, lang="fr ")]
    kept = filters.filter_language(statuses(spark, rows), ["fr"])
    assert [r["tweet_id"] for r in kept.collect()] == [1]


def test_entities_become_plain_lists(spark):
    ents = {
        "user_mentions": [{"screen_name": "a"}, {"screen_name": None}, {"screen_name": "a"}],
        "hashtags": None,
        "urls": [{"expanded_url": "https://x.example/a,b"}],
    }
    rows = [status(1, entities=ents), status(2, entities=None)]
    out = statuses(spark, rows).orderBy("tweet_id").collect()
    assert (out[0]["user_mentions"], out[0]["hashtags"], out[0]["urls"]) == (["a", "a"], [], ["https://x.example/a,b"])
    assert (out[1]["user_mentions"], out[1]["hashtags"], out[1]["urls"]) == ([], [], [])


def test_creation_time_forms_and_quarantine(spark):
    rows = [
        status(1, raw_created="Mon Mar 02 08:15:03 +0000 2026"),
        status(2, raw_created="2026-03-02T08:15:03Z"),
        status(3, raw_created=""),
        status(4, at=None),
        status(5, user_id=None, screen_name=None),
        status(6, at=None, user_id=None, screen_name=None),
        status(7, raw_created="Mon Mar 02 09:15:03 +0100 2026"),
    ]
    df = statuses(spark, rows, keep_raw_time=True)
    times = {r["tweet_id"]: r["created_at"] for r in df.collect()}
    assert times[1] == times[7] == dt.datetime(2026, 3, 2, 8, 15, 3)
    assert times[2] is None and times[3] is None
    q = {r["tweet_id"]: (r["reason"], r["raw_created_at"]) for r in quarantined_statuses(df).collect()}
    assert q == {
        2: ("bad_created_at", "2026-03-02T08:15:03Z"),
        3: ("bad_created_at", ""),
        4: ("bad_created_at", None),
        5: ("no_author", "Mon Mar 02 00:00:00 +0000 2026"),
        6: ("bad_created_at", None),
    }


def test_hashtag_tokens_keep_form_and_repeats(spark):
    df = statuses(spark, [status(1, "velora #4G #4G #4g! #")])
    assert sorted(texts(trends.explode_hashtags(df), "hashtag")) == ["#", "#4G", "#4G", "#4g!"]
    assert texts(trends.explode_hashtags(df, normalize=True), "hashtag") == ["#4g"] * 3


def test_one_tag_falls_in_twelve_windows(spark):
    df = statuses(spark, [status(1, "velora #t", at=T0 + dt.timedelta(seconds=7))])
    out = trends.hashtag_window_counts(trends.explode_hashtags(df)).orderBy("start").collect()
    assert len(out) == 12
    assert out[0]["start"] == dt.datetime(2026, 3, 1, 23, 59, 10)
    assert out[-1]["start"] == dt.datetime(2026, 3, 2, 0, 0, 5)
    assert all(r["end"] - r["start"] == dt.timedelta(seconds=60) and r["count"] == 1 for r in out)


def test_twelve_tied_tags_keep_first_ten(spark):
    tags = " ".join(f"#t{i:02d}" for i in range(12))
    df = statuses(spark, [status(1, "velora " + tags)])
    top = trends.top_hashtags(trends.minute_tag_counts(trends.explode_hashtags(df)), 10).orderBy("rank")
    assert [(r["rank"], r["hashtag"]) for r in top.collect()] == [(i + 1, f"#t{i:02d}") for i in range(10)]
    maps = trends.trend_maps(top).first()["hashtags"]
    assert maps == {f"#t{i:02d}": 1 for i in range(10)}


def test_code_point_order_breaks_ties(spark):
    df = statuses(spark, [status(1, "velora #4g #4G #b #B")])
    top = trends.top_hashtags(trends.minute_tag_counts(trends.explode_hashtags(df)), 2).orderBy("rank")
    assert texts(top, "hashtag") == ["#4G", "#4g"]


def test_minute_edges(spark):
    rows = [status(1, at=T0 + dt.timedelta(seconds=59)), status(2, at=T0 + dt.timedelta(seconds=60))]
    out = volume.post_volume(statuses(spark, rows)).orderBy("date").collect()
    assert [(r["date"].minute, r["count"]) for r in out] == [(0, 1), (1, 1)]


def test_latency_text(spark):
    df = spark.createDataFrame([(263,), (90000,), (360000,), (-5,), (None,)], "s long")
    out = df.select(format_hms(F.col("s")).alias("a"), format_hms(F.col("s"), wrap_days=True).alias("b")).collect()
    assert [r["a"] for r in out] == ["00:04:23", "25:00:00", "100:00:00", "-00:00:05", None]
    assert out[1]["b"] == "01:00:00"


def test_latency_counts_seconds_across_time_zones(spark):
    # Made up for the test: the answer is written two hours further east, 1 h 1 min 1 s later.
    asked = dt.datetime(2026, 3, 2, 22, 30, 0, tzinfo=UTC)
    east = dt.timezone(dt.timedelta(hours=2))
    answered = dt.datetime(2026, 3, 3, 1, 31, 1, tzinfo=east)
    posts = statuses(spark, [status(71, "velora ?", at=asked), status(72, "velora !", at=answered, reply_to=71)])
    out = enrich_posts(posts, LEXICON, posts.select("user_id", "tweet_id", "created_at"))
    row = out.where("tweet_id = 72").first()
    assert (row["response_seconds"], row["response_time"]) == (3661, "01:01:01")


def test_look_back_applies_to_each_reply(spark):
    day = dt.timedelta(days=1)
    rows = [status(1, at=T0), status(2, at=T0 + 5 * day, reply_to=1), status(3, at=T0 - day, reply_to=9)]
    posts = statuses(spark, rows)
    out = enrich_posts(posts, LEXICON, posts.select("user_id", "tweet_id", "created_at"), lookback_seconds=3 * 86400)
    assert out.where("tweet_id = 2").first()["response_seconds"] is None


def test_folded_posts_keep_their_arrival(spark):
    posts = enrich_posts(
        statuses(spark, [status(1, "new", received=T0 + dt.timedelta(hours=2))]), LEXICON,
        statuses(spark, []).select("user_id", "tweet_id", "created_at"),
    )
    older = enrich_posts(
        statuses(spark, [status(1, "old", received=T0 + dt.timedelta(hours=1))]), LEXICON,
        statuses(spark, []).select("user_id", "tweet_id", "created_at"),
    )
    folded = merge_posts(None, posts, keep_arrival=True)
    assert merge_posts(folded, older).first()["body"] == "new"


def test_unmatched_replies_keep_rows_with_null_latency(spark):
    rows = [status(1), status(2, reply_to=None), status(3, reply_to=-1), status(4, reply_to=0), status(5, reply_to=77)]
    posts = statuses(spark, rows)
    out = conversation.response_times(posts, posts.select("user_id", "tweet_id", "created_at"))
    assert sorted((r["tweet_id"], r["reply_id"], r["response_seconds"]) for r in out.collect()) == [
        (1, None, None),
        (2, None, None),
        (3, None, None),
        (4, None, None),
        (5, 77, None),
    ]


def test_lookback_bounds_parents(spark):
    rows = [
        status(1, at=T0),
        status(2, at=T0 + dt.timedelta(days=4), reply_to=1),
        status(3, at=T0 + dt.timedelta(days=2), reply_to=1),
        status(4, at=T0 - dt.timedelta(hours=1), reply_to=1),
    ]
    posts = statuses(spark, rows)
    known = posts.select("user_id", "tweet_id", "created_at")
    full = {r["tweet_id"]: r["response_seconds"] for r in conversation.response_times(posts, known).collect()}
    bounded = {
        r["tweet_id"]: r["response_seconds"]
        for r in conversation.response_times(posts, known, lookback_seconds=3 * 86400).collect()
    }
    assert full[2] == 4 * 86400 and full[4] == -3600
    assert bounded == {1: None, 2: None, 3: 2 * 86400, 4: None}


def test_lookback_counts_a_parent_from_its_earliest_copy(spark):
    reply = status(2, at=T0 + dt.timedelta(days=4), reply_to=1)
    copies = [status(1, at=T0), status(1, at=T0 + dt.timedelta(days=3))]
    posts = statuses(spark, [reply])
    known = statuses(spark, [*copies, reply]).select("user_id", "tweet_id", "created_at")
    bounded = conversation.response_times(posts, known, lookback_seconds=3 * 86400).collect()
    assert [r["response_seconds"] for r in bounded] == [None]


def test_latest_repost_total_wins_even_if_lower(spark):
    rows = [
        status(10, "velora", user_id=5),
        status(11, "RT velora", at=T0 + dt.timedelta(minutes=1), repost_of=(10, 5, 7)),
        status(12, "RT velora", at=T0 + dt.timedelta(minutes=2), repost_of=(10, 5, 5)),
        status(12, "RT velora", at=T0 + dt.timedelta(minutes=2), repost_of=(10, 5, 5)),
        status(13, "RT velora", at=T0 + dt.timedelta(minutes=3), repost_of=(99, 5, 50)),
        status(14, "RT velora", at=T0 + dt.timedelta(minutes=4), repost_of=(10, 6, 70)),
    ]
    df = statuses(spark, rows)
    posts, reposts = filters.split_reposts(df)
    known = posts.select("user_id", "tweet_id", "created_at")
    out = conversation.refresh_repost_counts(conversation.latest_repost_totals(reposts), known).collect()
    assert [(r["user_id"], r["tweet_id"], r["retweet_count"]) for r in out] == [(5, 10, 5)]
    orphans = conversation.orphan_reposts(reposts, known)
    assert sorted(r["tweet_id"] for r in orphans.collect()) == [13]


def test_repost_totals_merge_across_batches(spark):
    a = statuses(spark, [status(12, at=T0 + dt.timedelta(minutes=2), repost_of=(10, 5, 5))])
    b = statuses(spark, [status(11, at=T0 + dt.timedelta(minutes=1), repost_of=(10, 5, 7))])
    parts = conversation.latest_repost_totals(b).unionByName(conversation.latest_repost_totals(a))
    assert conversation.merge_repost_totals(parts).first()["retweet_count"] == 5


def test_reply_threads_roots_depths_and_cycles(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6), (8, 6), (9, 9), (3, 1)]
    posts = spark.createDataFrame(rows, "tweet_id long, reply_id long")
    out = {r["tweet_id"]: (r["root_id"], r["depth"]) for r in conversation.reply_threads(posts).collect()}
    assert out == {
        1: (1, 0),
        2: (1, 1),
        3: (1, 1),
        4: (1, 2),
        5: (5, 0),
        6: (None, None),
        7: (None, None),
        8: (None, None),
        9: (None, None),
    }


def test_long_chain_needs_few_rounds(spark):
    n = 300
    rows = [(1, None)] + [(i, i - 1) for i in range(2, n + 1)]
    posts = spark.createDataFrame(rows, "tweet_id long, reply_id long")
    out = {r["tweet_id"]: (r["root_id"], r["depth"]) for r in conversation.reply_threads(posts).collect()}
    assert out[n] == (1, n - 1) and out[150] == (1, 149)


def test_lexicon_conflicts(spark):
    entries = spark.createDataFrame(
        [("grave", "positive"), ("grave", "negative"), ("Pas", "negative"), ("pas", "stop"),
         ("parfait ", "positive"), ("", "negative"), ("x", "positive"), ("Le", "stop")],
        "word string, kind string",
    )
    got = sorted(tuple(r) for r in lexicon_conflicts(entries).collect())
    assert got == sorted(
        [("grave", "both_polarities"), ("Pas", "stop_word"), ("parfait ", "white_space"),
         ("", "one_character"), ("x", "one_character")]
    )


def test_split_reposts_routes_every_row(spark):
    df = statuses(spark, [status(1), status(2, repost_of=(1, 1, 3)), status(1)])
    out = sorted((r["tweet_id"], r["branch"]) for r in filters.branch(df).collect())
    assert out == [(1, "post"), (1, "post"), (2, "repost")]


def test_on_topic_keeps_copies(spark):
    rows = [status(1, "Velora top"), status(1, "Velora top"), status(2, "velora jus"), status(3, "bonjour")]
    out = filters.on_topic(statuses(spark, rows), CONFIG)
    assert sorted(r["tweet_id"] for r in out.collect()) == [1, 1]


def test_distinct_authors_estimate_is_close(spark):
    rows = [status(i, user_id=i % 500, at=T0 + dt.timedelta(seconds=i % 60)) for i in range(3000)]
    out = volume.distinct_authors_per_minute(statuses(spark, rows)).first()
    assert out["exact_posts"] == 3000
    assert abs(out["authors"] - 500) <= 25


def test_landed_frame_has_fixed_schema(spark):
    df = landed(spark, [status(1)])
    assert df.schema["user"].dataType.fieldNames() == ["id", "screen_name"]
    assert df.first()["received_at"] == (T0 + dt.timedelta(seconds=1)).astimezone(UTC).replace(tzinfo=None)


def test_replies_to_a_viral_post_are_split_between_tasks(spark):
    posts = spark.range(0, 60_000, 1, 8).select(
        F.col("id").alias("tweet_id"),
        F.lit(1).alias("user_id"),
        F.timestamp_seconds(F.col("id")).alias("created_at"),
        F.when(F.col("id") % 10 > 0, 5).otherwise(F.col("id") - 1).alias("reply_id"),
        F.repeat(F.lit("x"), F.lit(50)).alias("body"),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        timed = conversation.response_times(posts, posts.select("user_id", "tweet_id", "created_at"))
        assert timed.where("response_seconds = tweet_id - reply_id").count() == 59_999
        timed.collect()
        assert "skew=true" in timed._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
