"""Reports on support, authors, hashtags and words against brute-force answers
computed here on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from postwatch.operators.support import response_rate_by_hour, support_backlog
from postwatch.operators.volume import sentiment_shift_alerts
from postwatch.operators.words import surging_words
from postwatch.sources.lexicon import Lexicon

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)
HANDLES = ("velora", "velora_fr", "velora_aide")


def test_backlog_lists_unanswered_posts_to_brand_accounts(spark):
    rows = [
        # user_id, tweet_id, screen name, minutes after T0, reply_id, mentions
        (100, 10, "Velora_aide", 30, 1, ["client1"]),
        (1, 1, "client1", 0, None, ["Velora_aide"]),
        (2, 2, "client2", 5, None, ["VELORA_AIDE", "x"]),
        (3, 3, "client3", 6, None, []),
        (100, 4, "Velora_aide", 7, None, ["Velora_fr"]),
        (5, 5, "client5", 8, None, ["velora_fr"]),
        (6, 6, "client6", 9, 5, ["client5"]),
        (7, 7, None, 10, None, ["Velora_fr"]),
    ]
    posts = spark.createDataFrame(
        [(u, t, n, T0 + dt.timedelta(minutes=m), r, ms) for u, t, n, m, r, ms in rows],
        "user_id long, tweet_id long, user_screen_name string, created_at timestamp, reply_id long, user_mentions array<string>",
    )
    got = sorted(tuple(r) for r in support_backlog(posts, HANDLES).collect())
    newest = T0 + dt.timedelta(minutes=30)
    want = sorted(
        (t, u, T0 + dt.timedelta(minutes=m), int((newest - T0 - dt.timedelta(minutes=m)).total_seconds()))
        for u, t, n, m, r, ms in rows
        if t in (2, 5, 7)
    )
    assert got == want


def test_a_brand_answer_that_does_not_name_the_brand_counts(spark):
    posts = spark.createDataFrame(
        [(1, 1, "client1", T0, None, ["Velora_aide"])],
        "user_id long, tweet_id long, user_screen_name string, created_at timestamp, reply_id long, user_mentions array<string>",
    )
    replies = spark.createDataFrame([(100, "Velora_aide", 1)], "user_id long, user_screen_name string, reply_id long")
    assert support_backlog(posts, HANDLES).count() == 1
    assert support_backlog(posts, HANDLES, replies).count() == 0


def test_a_rise_of_exactly_one_fifth_alerts(spark):
    minute = lambda m: T0 + dt.timedelta(minutes=m)
    rows = [(minute(0), "NEGATIVE", 1), (minute(0), "NEUTRAL", 9), (minute(1), "NEGATIVE", 3), (minute(1), "NEUTRAL", 7)]
    counts = spark.createDataFrame(rows, "date timestamp, sentiment string, count long")
    assert [r["negative"] for r in sentiment_shift_alerts(counts).collect()] == [3]


def brute_alerts(counts, window=60, min_posts=5):
    per = {}
    for (minute, sentiment), c in counts.items():
        p, n = per.get(minute, (0, 0))
        per[minute] = (p + c, n + (c if sentiment == "NEGATIVE" else 0))
    out = []
    for minute, (p, n) in per.items():
        bp = sum(per.get(minute - k, (0, 0))[0] for k in range(1, window + 1))
        bn = sum(per.get(minute - k, (0, 0))[1] for k in range(1, window + 1))
        if p >= min_posts and bp > 0 and 5 * (n * bp - bn * p) >= p * bp:
            out.append((minute, p, n))
    return sorted(out)


def test_alerts_match_brute_force(spark):
    rng = random.Random(5)
    counts = {}
    for minute in range(0, 300):
        if rng.random() < 0.3:
            continue
        for sentiment in ("POSITIVE", "NEUTRAL", "NEGATIVE"):
            c = rng.randint(0, 6) + (8 if sentiment == "NEGATIVE" and 120 <= minute < 130 else 0)
            if c:
                counts[(minute, sentiment)] = c
    df = spark.createDataFrame(
        [(T0 + dt.timedelta(minutes=m), s, c) for (m, s), c in counts.items()],
        "date timestamp, sentiment string, count long",
    )
    got = sorted(
        (int((r["date"] - T0).total_seconds() // 60), r["posts"], r["negative"])
        for r in sentiment_shift_alerts(df).collect()
    )
    assert got == brute_alerts(counts)
    assert any(120 <= m < 130 for m, _, _ in got)


def test_top_authors_match_brute_force(spark):
    from postwatch.operators.volume import top_authors_per_day

    rng = random.Random(3)
    rows = []
    for i in range(800):
        day = rng.randint(0, 2)
        rows.append((i, rng.randint(1, 30), T0 + dt.timedelta(days=day, seconds=rng.randint(0, 80000)),
                     rng.choice([None, None, 5])))
    posts = spark.createDataFrame(rows, "tweet_id long, user_id long, created_at timestamp, reply_id long")
    got = sorted(tuple(r) for r in top_authors_per_day(posts, k=10).collect())
    stats = {}
    for _, user, at, reply in rows:
        p, r = stats.get((at.date(), user), (0, 0))
        stats[(at.date(), user)] = (p + 1, r + (reply is not None))
    want = []
    for day in sorted({d for d, _ in stats}):
        ranked = sorted(((u, p, r) for (d, u), (p, r) in stats.items() if d == day), key=lambda x: (-x[1], -x[2], x[0]))
        want += [(day, i + 1, u, p, r) for i, (u, p, r) in enumerate(ranked[:10])]
    assert got == sorted(want)


def test_first_seen_matches_brute_force(spark):
    from postwatch.operators.trends import hashtag_first_seen

    rng = random.Random(4)
    rows = [(i, T0 + dt.timedelta(seconds=rng.randint(0, 3 * 3600)), rng.choice(["#a", "#b", "#B", "#hot", "#hot"]))
            for i in range(600)]
    tags = spark.createDataFrame(rows, "tweet_id long, created_at timestamp, hashtag string")
    got = sorted(tuple(r) for r in hashtag_first_seen(tags).collect())
    want = []
    for tag in sorted({t for _, _, t in rows}):
        times = [at for _, at, t in rows if t == tag]
        first = min(times)
        early = sum(1 for at in times if at < first + dt.timedelta(hours=1))
        want.append((tag, first.replace(second=0), early, len(times)))
    assert got == sorted(want)


def test_brand_answers_count_within_the_hour_only(spark):
    minutes = lambda m: T0 + dt.timedelta(minutes=m)
    posts = spark.createDataFrame(
        [
            (1, 1, minutes(0), "@Velora_aide bonjour"),
            (1, 1, minutes(5), "@Velora_aide bonjour"),  # a later copy of the same post
            (2, 2, minutes(1), "bonjour @VELORA_FR"),
            (3, 3, minutes(2), "@velora_aide_x bonjour"),  # names another account
            (100, 4, minutes(3), "@velora_fr bonjour"),  # by a brand account
            (5, 5, None, "@velora_fr bonjour"),
        ],
        "user_id long, tweet_id long, created_at timestamp, body string",
    )
    replies = spark.createDataFrame(
        [
            (100, "Velora_aide", 1, minutes(60), False),
            (100, "renamed", 2, minutes(62), False),
            (100, "Velora_aide", 2, minutes(10), True),
            (7, "client7", 2, minutes(10), False),
        ],
        "user_id long, user_screen_name string, reply_id long, created_at timestamp, is_retweet boolean",
    )
    assert [tuple(r) for r in response_rate_by_hour(posts, replies, HANDLES).collect()] == [(8, 2, 1, 0.5)]


def test_a_word_surges_at_exactly_three_times_its_share(spark):
    lexicon = Lexicon(positive=(), negative=(), stop=("le",))
    hour = lambda h: T0 + dt.timedelta(hours=h)
    rows = [(hour(0), "le réseau")] * 10 + [(hour(0), "bonjour")] * 30
    rows += [(hour(24), "Réseau réseau")] * 15 + [(hour(24), "bonjour")] * 5 + [(None, "réseau")]
    posts = spark.createDataFrame(rows, "created_at timestamp, body string")
    assert [tuple(r) for r in surging_words(posts, lexicon).collect()] == [(hour(24), "réseau", 15, 20, 10, 40)]
    assert surging_words(posts.limit(0), lexicon).count() == 0
