"""Cross-validated settings against models fitted one by one in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

from postwatch.ml.tuning import tune_naive_bayes

LABELLED = "line_no long, id long, label double, text string"


def pieces(text: str, size: int, buckets: int) -> list[int]:
    found = []
    for i in range(max(len(text) - size + 1, 1)):
        value = 0
        for c in text[i : i + size]:
            value = 31 * value + ord(c)
        found.append(value % buckets)
    return found


def plain_correct(rows, size, buckets, smoothing) -> tuple[int, int]:
    n = correct = 0
    for fold in range(5):
        test = [r for r in rows if r[1] is not None and r[1] % 5 == fold]
        train = [r for r in rows if r[1] is None or r[1] % 5 != fold]
        texts = Counter(r[2] for r in train)
        seen = {c: Counter(p for r in train if r[2] == c for p in pieces(r[3], size, buckets)) for c in texts}
        total = {c: sum(seen[c].values()) + buckets * smoothing for c in texts}
        for _, _, label, text in test:
            score = {
                c: math.log((texts[c] + smoothing) / (len(train) + len(texts) * smoothing))
                + sum(math.log((seen[c][p] + smoothing) / total[c]) for p in pieces(text, size, buckets))
                for c in texts
            }
            n += 1
            correct += label == min(score, key=lambda c: (-score[c], c))
    return n, correct


def test_settings_equal_models_fitted_one_by_one(spark):
    rng = random.Random(5)
    words = {0.0: ["nul", "panne", "lent", "é", "😡"], 1.0: ["merci", "top", "super", "à", "😀"]}
    rows = []
    for i in range(300):
        label = float(rng.random() < 0.4)
        known = words[label] if rng.random() < 0.6 else words[0.0] + words[1.0]
        text = " ".join(rng.choices(known, k=rng.randrange(1, 4)))
        rows.append((i, None if i % 17 == 0 else rng.randrange(-50, 1000), label, text))
    rows += [(900, 3, 1.0, "a"), (901, 4, 0.0, "ab"), (902, 4, 0.0, "ab")]
    got = tune_naive_bayes(spark.createDataFrame(rows, LABELLED).repartition(4)).collect()
    want = {(g, b, s): plain_correct(rows, g, b, s) for g in (2, 3) for b in (1000, 10_000) for s in (0.1, 1.0, 10.0)}
    assert {(r.grams, r.buckets, r.smoothing): (r.n, r.correct) for r in got} == want
    assert all(r.accuracy == r.correct / r.n for r in got)
    best = min(want, key=lambda k: (-want[k][1], k))
    assert [(r.grams, r.buckets, r.smoothing) for r in got if r.chosen] == [best]


def test_the_table_is_read_once(spark):
    # Parsing a large table again for each pass takes longer than the passes themselves.
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [(i, i, float(i % 2), f"texte {i % 7}") for i in range(40)]
    tune_naive_bayes(spark.createDataFrame(rows, LABELLED).mapInPandas(count, LABELLED), grams=(2,), buckets=(1000,))
    assert read.value == 40


def test_no_texts_give_every_setting_without_accuracy(spark):
    got = tune_naive_bayes(spark.createDataFrame([], LABELLED)).collect()
    assert len(got) == 12 and sum(r.chosen for r in got) == 1 and all(r.n == 0 and r.accuracy is None for r in got)
