"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from postwatch.llm.spelling import frequent_words, group_spelling_variants, text_words


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts: dict[str, int], ratio: float) -> dict[str, tuple]:
    near = {w: sorted((-counts[x], x) for x in counts if one_edit(w, x)) for w in counts}
    form = {w: found[0][1] for w, found in near.items() if found and -found[0][0] >= ratio * counts[w]}
    result = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        result[w] = (form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w)))
    return result


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abà", k=rng.randint(1, 6))) for _ in range(250)} | {"aaaa", "aaaaa", "ÿ😀x", "ÿx", "zzzzzz"}
    counts = {w: rng.choice([1, 2, 2, 5, 11, 40]) for w in words}
    # Other columns clash with names used inside.
    rows = [(w, n, "x", 1) for w, n in counts.items()] + [(None, 4, "x", 1)]
    frame = spark.createDataFrame(rows, "word string, n long, prefix string, letter int")
    for ratio in (2, 3):
        got = {r["word"]: tuple(r[c] for c in ("form", "root", "n", "n_near", "form_n")) for r in group_spelling_variants(frame, ratio).collect()}
        assert got == brute_force(counts, ratio)
    assert group_spelling_variants(frame.limit(0)).count() == 0


def test_chains_of_forms_are_followed_to_the_end(spark):
    # Each word differs from the next in one letter and is half as frequent.
    chain = ["a" * i + "b" * (12 - i) for i in range(13)]
    frame = spark.createDataFrame([(w, 2**i) for i, w in enumerate(chain)], "word string, n long")
    assert {r["root"] for r in group_spelling_variants(frame).collect()} == {"a" * 12}


def test_words_of_whole_texts(spark, documents):
    texts = ["Don't STOP, Été!", None, "", "12 -", "stopped stopped_Stopped ÉTÉ", "long " * 50_000 + "tail"]
    words = [r["word"] for r in text_words(documents(texts)).collect() if r["id"] < 5]
    assert sorted(words) == sorted(["don", "t", "stop", "Été", "stopped", "stopped", "stopped", "ÉtÉ"])
    counts = frequent_words(text_words(documents(texts)), min_length=4).collect()
    assert sorted(map(tuple, counts)) == [("long", 50_000), ("stopped", 3)]
