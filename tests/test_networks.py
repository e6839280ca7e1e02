"""Influence and communities of made-up repost networks against plain solutions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from builders import status, statuses
from postwatch.operators.networks import coordinated_accounts, influential_authors, repost_communities, repost_links


def network(seed: int) -> set[tuple[int, int]]:
    """A hub, circles, chains and accounts that only repost or are only reposted."""
    rng = random.Random(seed)
    links = {(a, rng.randrange(1, 60)) for a in range(1, 60) for _ in range(rng.randrange(4))}
    links |= {(a, 7) for a in range(100, 140)} | {(200, 201), (201, 200), (300, 301), (301, 302)}
    return {(a, b) for a, b in links if a != b}


def dense_influence(links: set[tuple[int, int]]) -> dict[int, float]:
    nodes = sorted({x for link in links for x in link})
    at, n = {x: i for i, x in enumerate(nodes)}, len(nodes)
    out = Counter(a for a, _ in links)
    moves = np.zeros((n, n))
    for a, b in links:
        moves[at[b], at[a]] = 1 / out[a]
    for x in nodes:
        if not out[x]:
            moves[:, at[x]] = 1 / n
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n)).tolist()))


def plain_communities(links: set[tuple[int, int]], rounds: int) -> dict[int, int]:
    near: dict[int, set[int]] = {}
    for a, b in links:
        near.setdefault(a, {a}).add(b)
        near.setdefault(b, {b}).add(a)
    labels = {x: x for x in near}
    for _ in range(rounds):
        votes = {x: Counter(labels[y] for y in near[x]) for x in near}
        labels = {x: min(v, key=lambda label: (-v[label], label)) for x, v in votes.items()}
    return labels


@pytest.mark.parametrize("seed", [1, 2])
def test_networks_equal_plain_solutions(spark, seed):
    links = network(seed)
    frame = spark.createDataFrame(sorted(links), "user_id long, author_id long")
    want, got = dense_influence(links), {r["user_id"]: r for r in influential_authors(frame).collect()}
    assert set(got) == set(want)
    assert all(got[x]["influence"] == pytest.approx(want[x], rel=2e-6) for x in want)
    assert sum(r["influence"] for r in got.values()) == pytest.approx(1)
    assert {x: r["reposters"] for x, r in got.items()} == {x: sum(b == x for _, b in links) for x in want}
    for rounds in (1, 6):
        labels = plain_communities(links, rounds)
        found = {r["user_id"]: (r["community"], r["members"]) for r in repost_communities(frame.repartition(5), rounds).collect()}
        sizes = Counter(labels.values())
        assert found == {x: (label, sizes[label]) for x, label in labels.items()}


def test_links_are_distinct_and_leave_out_own_reposts(spark):
    rows = [status(i, user_id=u, repost_of=(9, a, 1)) for i, (u, a) in enumerate([(1, 2), (1, 2), (2, 2), (3, None), (None, 2), (2, 1)])]
    links = repost_links(statuses(spark, rows))
    assert sorted(map(tuple, links.collect())) == [(1, 2), (2, 1)]
    assert influential_authors(links.limit(0)).count() == repost_communities(links.limit(0)).count() == 0


def plain_partners(sets: dict[int, set[int]], share: float) -> dict[int, tuple[int, int, float]]:
    best = {}
    for a, mine in sets.items():
        found = [(len(mine & s), len(mine & s) / len(mine | s), -b) for b, s in sets.items() if b != a]
        found = [f for f in found if f[1] >= share]
        if found:
            common, similarity, b = max(found)
            best[a] = (-b, common, similarity)
    return best


@pytest.mark.parametrize("seed, share", [(1, 0.5), (2, 0.5), (3, 0.8), (4, 0.3)])
def test_partners_equal_a_comparison_of_all_accounts(spark, seed, share):
    rng = random.Random(seed)
    sets = {a: {1} for a in range(1, 30)}  # reposted one viral post and nothing else
    sets |= {a: {1, 1000 + a} for a in range(30, 50)}
    sets |= {a: set(rng.sample(range(2, 14), rng.randrange(1, 9))) for a in range(50, 150)}
    campaign = rng.sample(range(100, 400), 60)
    sets |= {a: set(rng.sample(campaign, rng.randrange(25, 60))) for a in range(150, 180)}
    sets |= {500: {1, 2, 3, 4001, 4002, 4003}, 501: {4001, 4002, 4003}, 502: {9001}}
    rows = [(a, o) for a, s in sets.items() for o in s for _ in range(rng.randrange(1, 3))] + [(None, 1), (7, None)]
    found = coordinated_accounts(spark.createDataFrame(rows, "user_id long, retweeted_id long").repartition(5), share)
    assert {r["user_id"]: (r["partner_id"], r["common"], r["similarity"]) for r in found.collect()} == plain_partners(sets, share)
    assert found.count() == len(plain_partners(sets, share))


def test_no_reposts_give_no_partners(spark):
    assert coordinated_accounts(spark.createDataFrame([], "user_id long, retweeted_id long")).count() == 0
