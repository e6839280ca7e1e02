"""Hard negatives and cover tree searches against a full comparison."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from postwatch.llm import hard_negatives
from postwatch.llm.cover_tree import CoverTree, Queries, Ranges


def brute_force(rows, anchors, positives, negatives, low, high):
    want = []
    for a, (label, vector) in rows.items():
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, lab) for i, (lab, v) in rows.items() if i != a)
        for p, pid, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p]
            want += [(a, pid, k, i, -p, -s) for k, (s, i, _) in enumerate(fits[:negatives], 1)]
    return sorted(want)


def clustered(rng, n, d):
    """Whole-number vectors in tight and wide groups, with copies among them."""
    centers = rng.integers(-200, 200, (12, d))
    spread = rng.choice([0, 3, 60], n)[:, None]
    return centers[rng.integers(0, 12, n)] + (rng.normal(size=(n, d)) * spread).astype(int)


def test_search_equals_full_comparison():
    rng = np.random.default_rng(3)
    vectors = clustered(rng, 3000, 6).astype(float)
    ids, labels = rng.permutation(3000), rng.integers(0, 4, 3000)
    tree = CoverTree(ids, labels, vectors, leaf=8, fanout=5)
    queries = np.vstack([clustered(rng, 20, 6), np.zeros((1, 6))]).astype(float)
    products = queries @ vectors.T
    top = 100 * products.max(axis=1)
    low, high = np.stack([top - np.inf, 0.3 * top, 0 * top], 1).ravel(), np.stack([top + np.inf, 0.9 * top, 0 * top], 1).ravel()
    of_query = np.repeat(np.arange(21), 3)
    for same in (True, False):
        wanted = Queries(ids[:21], np.full(21, 2), queries, same)
        at, got, values = tree.search(wanted, Ranges(of_query, low, high), 10)
        for i, q in enumerate(of_query):
            good = ((labels == 2) == same) & (100 * products[q] >= low[i]) & (100 * products[q] <= high[i]) & (ids != ids[q])
            order = np.lexsort((ids[good], -products[q][good]))[:10]
            assert got[at == i].tolist() == ids[good][order].tolist()
            assert values[at == i].tolist() == products[q][good][order].tolist()


def test_negatives_equal_brute_force_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 70)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 9)
    monkeypatch.setattr(hard_negatives, "SEARCHED_ANCHORS", 4)
    rng = np.random.default_rng(8)
    rows = {i: (int(rng.integers(0, 3)), v) for i, v in enumerate(clustered(rng, 300, 5).tolist())}
    rows[17] = (1, rows[17][1][:3])
    odd = [(900, None, [1.0] * 5), (901, 1, None), (902, 1, [1.0, None]), (903, 1, [float("nan")] * 5), (904, 1, [float("inf")] * 5), (None, 1, [1.0])]
    data = [(i, label, [float(x) for x in v], 1, "x") for i, (label, v) in rows.items()] + [(*r, 1, "x") for r in odd]
    frame = spark.createDataFrame(data + data[:3], "vec_id long, label int, embedding array<double>, id long, score string")
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, 4, 6)
    got = sorted(tuple(r) for r in found.collect())
    assert got == brute_force(rows, range(0, 300, 10), 4, 6, 30, 90) and len(got) > 100
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0
