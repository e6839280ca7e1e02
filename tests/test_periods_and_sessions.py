"""Author sketches against exact counts, and support sessions against a plain reading."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from builders import data_dir
from postwatch.functions.text import word_tokens
from postwatch.operators import volume
from postwatch.plans import jobs
from postwatch.plans.inputs import Inputs
from postwatch.session import new_work_dir
from postwatch.sinks.tables import AuthorTable


def test_authors_of_any_period_are_close_to_exact(spark):
    statuses = Inputs(spark, data_dir("sf0.01")).on_topic().select("user_id", "created_at")
    table = AuthorTable(spark, new_work_dir(spark, "authors")).create()
    late = F.pmod(F.col("user_id"), F.lit(3)) == 0
    for batch, part in enumerate((statuses.where(~late), statuses.where(late), statuses.limit(500))):
        table.write(volume.author_sketches(part), batch)
    assert table.minutes().count() == statuses.select(F.date_trunc("minute", "created_at")).distinct().count()
    off = []
    got = {(r["period"], r["start"]): r["authors"] for r in volume.authors_per_period(table.minutes()).collect()}
    for period in ("hour", "day", "week"):
        exact = statuses.groupBy(F.date_trunc(period, "created_at").alias("start")).agg(F.countDistinct("user_id").alias("n"))
        off += [abs(got.pop((period, r["start"])) / r["n"] - 1) for r in exact.collect()]
    assert not got and max(off) <= 0.15 and sum(x <= 0.05 for x in off) >= 0.95 * len(off)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_support_sessions_equal_a_plain_reading(spark, folder):
    inputs = Inputs(spark, data_dir(folder))
    names = {t.lower() for t in inputs.config.track}
    columns = ["user_id", "tweet_id", "created_at", "body", "user_screen_name", "reply_id"]
    stored = [r.asDict() | {"is_retweet": False} for r in inputs.post_store().select(*columns).collect()]
    every = [r.asDict() for r in inputs.statuses().select(*columns, "is_retweet").collect()] + stored
    brand = {r["user_id"] for r in every if (r["user_screen_name"] or "").lower() in names}
    posts = inputs.posts().select(*columns).unionByName(inputs.post_store().select(*columns))
    customers, asked = defaultdict(dict), defaultdict(set)

    def add(customer, row, by_brand):
        message = (row["created_at"], row["tweet_id"], row["body"] or "", by_brand)
        seen = customers[customer]
        seen[row["tweet_id"]] = min(seen.get(row["tweet_id"], message), message)

    for r in posts.withColumn("tokens", word_tokens(F.col("body"))).collect():
        if r["user_id"] not in brand and r["created_at"] and any(t[:1] == "@" and t[1:].lower() in names for t in r["tokens"] or []):
            add(r["user_id"], r, False)
            asked[r["tweet_id"]].add(r["user_id"])
    for r in every:
        if r["user_id"] in brand and r["created_at"] and not r["is_retweet"]:
            for customer in asked.get(r["reply_id"], ()):
                add(customer, r, True)
    bodies, want = set(), []
    for customer, found in customers.items():
        session = []
        for message in [*sorted(found.values()), None]:
            if session and (message is None or (message[0] - session[-1][0]).total_seconds() > 1800):
                own = [m for m in session if not m[3]]
                want.append((customer, session[0][0], session[-1][0], len(own), len(session) - len(own), own[:1], own[-1:]))
                bodies |= {m[2] for m in own}
                session = []
            session.append(message)
    scored = inputs.with_sentiment(spark.createDataFrame([(b,) for b in bodies], "body string"))
    mood = {r["body"]: r["sentiment"] for r in scored.collect()}
    want = [(*w[:5], *(mood[own[0][2]] if own else None for own in w[5:])) for w in want]
    got = [tuple(r) for r in jobs.support_sessions(spark, data_dir(folder)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and any(w[4] for w in want)
