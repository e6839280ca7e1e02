"""Escalated posts against a plain reading of the whole archive."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import CONFIG, T0, data_dir, status, statuses
from postwatch.operators.support import addresses, brand_accounts
from postwatch.plans import streams
from postwatch.plans.inputs import Inputs
from postwatch.session import new_work_dir
from postwatch.streaming.escalations import Escalations

HOUR = 3600


def required_and_allowed(spark, folder: str) -> tuple[set, set]:
    """Posts that must be escalated, and those that may be."""
    inputs = Inputs(spark, folder)
    stored, statuses = inputs.post_store(), inputs.statuses()
    brand = {r[0] for r in brand_accounts(stored, inputs.config.track).collect()}
    times = [F.unix_seconds("created_at").alias("at"), F.unix_micros("received_at").alias("received")]
    valid = statuses.where("created_at IS NOT NULL AND user_id IS NOT NULL")
    clock, newest = [], 0
    for r in valid.select(*times).orderBy("received").collect():
        if r["at"] > newest:
            newest = r["at"]
            clock.append((newest, r["received"]))
    answers: dict[int, list] = {}
    for r in stored.select("user_id", "reply_id", F.unix_seconds("created_at").alias("at"), F.lit(0).alias("received")).union(
        valid.where("NOT is_retweet").select("user_id", "reply_id", *times)
    ).where("reply_id > 0").collect():
        if r["user_id"] in brand:
            answers.setdefault(r["reply_id"], []).append((r["at"], r["received"]))
    waiting: dict[int, tuple] = {}
    for r in inputs.posts().where(addresses(inputs.config.track)).select("tweet_id", "user_id", *times).collect():
        if r["user_id"] not in brand:
            waiting[r["tweet_id"]] = min(waiting.get(r["tweet_id"], (r["at"], r["user_id"])), (r["at"], r["user_id"]))
    required, allowed = set(), set()
    for tweet_id, (at, user_id) in waiting.items():
        over = next((received for newest, received in clock if newest > at + HOUR), None)
        in_time = [received for answered, received in answers.get(tweet_id, []) if 0 <= answered - at <= HOUR]
        if over is not None and not in_time:
            required.add((tweet_id, user_id, at))
        if over is not None and not any(received < over for received in in_time):
            allowed.add((tweet_id, user_id, at))
    return required, allowed


@pytest.mark.parametrize("stop_after", [(), (1, 4)])
def test_unanswered_posts_are_escalated_once(spark, stop_after):
    folder = data_dir("sf0.001")
    found = streams.stream_support_escalations(spark, folder, stop_after)
    rows = [(r[0], r[1], r[2]) for r in found.select("tweet_id", "user_id", F.unix_seconds("created_at")).collect()]
    required, allowed = required_and_allowed(spark, folder)
    assert len(rows) == len(set(rows)) and len(required) > 10
    assert required <= set(rows) <= allowed


def test_answers_and_copies_are_known_to_later_batches(spark):
    # The posts are made up for this test. Account 9 is the brand's.
    minutes = lambda m: T0 + dt.timedelta(minutes=m)
    ask = lambda id, at, user=1: status(id, "@velora panne", at=minutes(at), user_id=user)
    reply = lambda id, to, at: status(id, "bonjour", at=minutes(at), user_id=9, reply_to=to)
    batches = [
        [ask(1, 0), ask(2, 0), ask(3, 5), reply(50, 4, 20), ask(8, 0, user=9)],
        [ask(4, 10), reply(51, 2, 60), reply(52, 3, 66), ask(5, 60)],  # 1 and 3 are due after this batch
        [ask(1, 0), ask(2, 0), status(60, "autre", at=minutes(120), lang="en"), ask(7, 0)],  # 5 is due at minute 120, not over
        [status(61, "autre", at=minutes(121), lang="en")],
    ]
    brand = spark.createDataFrame([(9,)], "user_id long")
    known = spark.createDataFrame([(7, minutes(30))], "tweet_id long, answered_at timestamp")
    found = Escalations(spark, new_work_dir(spark, "escalations"), CONFIG, brand, known)
    ids = []
    for batch_id, rows in enumerate(batches):
        for _ in range(2):  # a batch that runs again changes nothing
            found.process_batch(statuses(spark, rows, keep_raw_time=True), batch_id)
        ids.append(sorted(r["tweet_id"] for r in found.escalated().collect()))
    assert ids == [[], [1, 3], [1, 3], [1, 3, 5]]
