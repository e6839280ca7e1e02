"""Hashtag bursts against a plain search over all ways to choose runs."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from builders import T0
from postwatch.operators.trends import hashtag_bursts

TAGS = "tweet_id long, created_at timestamp, hashtag string"


def plain_bursts(rows: list[tuple]) -> dict[tuple[str, dt.datetime], tuple]:
    """The best total of the first minutes, with and without a run open at their end."""
    used = Counter((tag, at.replace(second=0)) for _, at, tag in {(i, at.replace(second=0), tag) for i, at, tag in rows if at})
    every, tags = Counter(), Counter()
    for (tag, minute), n in used.items():
        every[minute] += n
        tags[tag] += n
    minutes, found = sorted(every), {}
    for tag, n in tags.items():
        share = n / sum(tags.values())
        closed, opened = (0.0, ()), (-math.inf, ())
        for i, minute in enumerate(minutes):
            gain = used[tag, minute] * math.log(2) - every[minute] * share
            begun = (closed[0] - math.log(len(minutes)) + gain, (*closed[1], (i, i)))
            longer = (opened[0] + gain, (*opened[1][:-1], (opened[1][-1][0], i))) if opened[1] else opened
            opened = max(begun, longer, key=lambda x: x[0])
            closed = max(closed, opened, key=lambda x: x[0])
        for a, b in closed[1]:
            run = minutes[a : b + 1]
            uses = sum(used[tag, m] for m in run)
            strength = uses * math.log(2) - sum(every[m] for m in run) * share
            found[tag, run[0]] = (run[-1] + dt.timedelta(minutes=1), uses, pytest.approx(strength))
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bursts_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        minute = rng.choice([rng.randrange(4000), rng.randrange(1400, 1460)])  # two days and more, busy around midnight
        waves = {"#panne": 1410 <= minute < 1425 or 1450 <= minute < 1460 or 3000 <= minute < 3100, "#fibre": 300 <= minute < 900}
        tag = rng.choice(["#a", "#b", f"#rare{i % 400}", *(t for t, on in waves.items() if on or rng.random() < 0.1)])
        rows.append((i, (T0 + dt.timedelta(seconds=60 * minute + rng.randrange(60))).replace(tzinfo=None), tag))
    rows += rows[::7] + [(9999, None, "#a")]
    frame = spark.createDataFrame(rows, TAGS)
    got = {(r["hashtag"], r["start"]): (r["end"], r["uses"], r["strength"]) for r in hashtag_bursts(frame.repartition(5)).collect()}
    want = plain_bursts([tuple(r) for r in frame.collect()])
    assert got == want and len(want) >= 2


def test_one_minute_and_no_rows(spark):
    assert hashtag_bursts(spark.createDataFrame([], TAGS)).count() == 0
    # The only minute is the usual one.
    assert hashtag_bursts(spark.createDataFrame([(1, T0, "#a"), (2, T0, "#b"), (3, T0, "#b")], TAGS)).count() == 0
