"""Exact, near and passage deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
import uuid

import numpy as np

from postwatch.llm.components import connected_components
from postwatch.llm.exact_dedup import DigestIndex, deduplicate
from postwatch.llm.hashing import LONG_TEXT, word_hashes
from postwatch.llm.minhash import superminhash
from postwatch.llm.near_dedup import find_near_duplicates
from postwatch.llm.repeated_passages import remove_repeated_passages
from postwatch.session import new_work_dir


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_exact_copies_keep_the_largest_id_and_later_batches_the_indexed_one(spark, documents):
    index = DigestIndex(spark, f"t_{uuid.uuid4().hex}", new_work_dir(spark, "index"), 4)
    texts = ["Abc", "aBC", None, "", "É", "é", "x"]
    rows = {r["doc_id"]: r for r in deduplicate(documents(texts), index).collect()}
    assert [rows[i]["keep_id"] for i in range(7)] == [1, 1, 3, 3, 4, 5, 6]
    assert [rows[i]["group_size"] for i in range(7)] == [2, 2, 2, 2, 1, 1, 1]
    assert rows[0]["text_sha256"] == hashlib.sha256(b"abc").hexdigest()
    later = {r["doc_id"]: r for r in deduplicate(documents(["ABC", "new"], first=50), index).collect()}
    assert (later[50]["keep_id"], later[50]["kept"], later[51]["kept"]) == (1, False, True)
    assert deduplicate(documents([]), index).count() == 0


def test_words_of_long_texts_are_never_cut():
    pair = word_hashes("alpha gamma")
    for separator in " \t\n\v\f\r":
        found = word_hashes(separator.join(["alpha", "gamma"] * (LONG_TEXT // 10)))
        assert np.array_equal(found, np.tile(pair, LONG_TEXT // 10))
    assert len(word_hashes("x" * (2 * LONG_TEXT) + "\talpha")) == 2
    assert len(word_hashes("x" * (2 * LONG_TEXT))) == 1


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    off = []
    for _ in range(200):
        pool = rng.integers(0, 1 << 63, 240, dtype=np.uint64)
        a, b = pool[:220], pool[20:]
        off.append((superminhash(a) == superminhash(b)).mean() - 200 / 240)
    assert abs(np.mean(off)) < 0.01 and np.std(off) < 0.05
    assert np.isinf(superminhash(np.zeros(0, np.uint64))).all()


def brute_force_groups(texts):
    """Shingle sets of three words, and the smallest document each one reaches over links of 85 %."""
    shingles = []
    for t in texts:
        w = (t or "").lower().split()
        shingles.append({tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return shingles, group


def test_near_duplicates_equal_brute_force(spark, documents):
    rng = random.Random(4)
    texts = [None, "", " \n", "one two", "One TWO", "one"]
    for _ in range(6):
        base = words(rng, 120)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(120)] = "changed" + str(rng.random())
            texts.append(" ".join(copy))
    shingles, group = brute_force_groups(texts)
    got = {r["doc_id"]: r for r in find_near_duplicates(documents(texts), 85, 3).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in shingles]
    assert find_near_duplicates(documents([])).count() == 0


def test_links_outside_the_pivots_group_are_found(spark, documents):
    rng = random.Random(9)
    base, texts = words(rng, 150), []
    for branch in range(12):
        # Edits, cuts and insertions that a branch shares take it away from the
        # base; its members differ little from each other.
        shared = list(base)
        for _ in range(rng.randrange(3, 9)):
            at = rng.randrange(len(shared))
            shared[at : at + rng.randrange(2)] = words(rng, rng.randrange(3))
        for _ in range(10):
            copy = list(shared)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(base)
            texts.append(" ".join(copy))
    group = brute_force_groups(texts)[1]
    assert 1 < len(set(group)) < len(texts)
    # Bands of one slot make candidates of all pairs that could be linked.
    found = find_near_duplicates(documents(texts), 85, 3, bands=64, band_rows=1).collect()
    assert [r["component_id"] for r in sorted(found, key=lambda r: r["doc_id"])] == group


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (5, 5)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_repeated_passages_equal_brute_force(spark, documents):
    rng = random.Random(2)
    shared = [" ".join(words(rng, 14)) for _ in range(5)]
    texts = [None, "", "é" * 24, "é" * 25, "é" * 25, "a" * 200, "b" + "a" * 70]
    texts += [" ".join(words(rng, 8) + rng.sample(shared, 2) + words(rng, 3)) for _ in range(25)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        starts = [data[j : j + 50] for j in range(len(data) - 49)]
        gone = {k for j, s in enumerate(starts) if s in seen for k in range(j, j + 50)}
        seen.update(starts)
        want[i] = bytes(c for k, c in enumerate(data) if k not in gone)
    got = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeated_passages(documents(texts)).collect()}
    assert got == want
    assert remove_repeated_passages(documents([])).count() == 0
