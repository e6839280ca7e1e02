"""Choosing Naive Bayes settings by cross-validation, in two passes over the texts.

A Naive Bayes model is nothing but counts. So each part of the texts is counted
once, and the model that a part is judged by is all counts less its own.
Fitting a model for each setting and part would read the texts dozens of times.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwatch.ml.features import gram_values_sql
from postwatch.session import shared_root

SETTINGS = "grams int, buckets int, smoothing double, n long, correct long, accuracy double, chosen boolean"


def _of_others(columns: list[str], *keys: str) -> list[Column]:
    """Each column's sum over all parts of the texts, less the row's own part."""
    every = Window.partitionBy(*(keys or [F.lit(0)]))
    return [(F.sum(c).over(every) - F.col(c)).alias(c) for c in columns]


def tune_naive_bayes(
    rows: DataFrame,
    grams: tuple[int, ...] = (2, 3),
    buckets: tuple[int, ...] = (1000, 10_000),
    smoothing: tuple[float, ...] = (0.1, 1.0, 10.0),
    folds: int = 5,
) -> DataFrame:
    """How many held-out texts each setting labels right; the best one is `chosen`.

    Texts are held out by `id` modulo `folds`; those without an id only train. A text
    gets the label of the highest score, ties the smaller label. Ties between
    settings go to the smaller piece, then fewer buckets, then less smoothing.
    The result has one row per setting, also if there are no texts.

    The counts sent to all tasks have at most one row for each piece size, bucket
    and fold, however many texts there are.
    """
    shared_root(rows.sparkSession)  # sets the checkpoint folder
    # Equal texts are counted and scored once. All passes read these rows, not the table again.
    fold = F.pmod("id", F.lit(folds)).alias("fold")
    texts = rows.groupBy(fold, "label", "text").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    labels = sorted(r["label"] for r in texts.select("label").distinct().collect())
    found = _held_out_right(texts, labels, grams, buckets, smoothing) if labels else {}
    table = [(*setting, *found.get(setting, (0, 0))) for setting in product(sorted(grams), sorted(buckets), sorted(smoothing))]
    best = max(table, key=lambda t: t[4])  # the first of the best
    return rows.sparkSession.createDataFrame([(*t, t[4] / t[3] if t[3] else None, t is best) for t in table], SETTINGS)


def _held_out_right(texts: DataFrame, labels: list[float], grams, buckets, smoothing) -> dict[tuple, tuple[int, int]]:
    """For each setting, how many texts were held out and how many of them got their label.

    `texts` has the columns `fold`, `label`, `text` and `n`, its number of rows.
    """
    seen, size, texts_of = ([f"{kind}{i}" for i in range(len(labels))] for kind in ("seen", "size", "texts"))
    per_label = lambda names: [
        F.coalesce(F.sum(F.when(F.col("label") == label, F.col("n"))), F.lit(0)).alias(c) for label, c in zip(labels, names)
    ]
    pieces = [
        F.expr(
            f"transform({gram_values_sql('text', g)}, "
            f"v -> named_struct('grams', {g}, 'buckets', {b}, 'bucket', CAST(pmod(v, {b}) AS INT)))"
        )
        for g, b in product(grams, buckets)
    ]
    # A text gives some hundred rows, so few bytes of texts are still work for many tasks.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    features = texts.repartition(tasks, "text").select("*", F.explode(F.concat(*pieces)).alias("piece")).select(*texts.columns, "piece.*")
    counted = features.groupBy("grams", "buckets", "bucket", "fold").agg(*per_label(seen)).checkpoint()
    choices = list(product(range(len(labels)), range(len(smoothing))))
    known = counted.select("grams", "buckets", "bucket", "fold", *_of_others(seen, "grams", "buckets", "bucket")).select(
        "grams", "buckets", "bucket", "fold", *(F.log(F.col(seen[i]) + smoothing[j]).alias(f"score{i}_{j}") for i, j in choices)
    )
    sizes = counted.groupBy("grams", "buckets", "fold").agg(*(F.sum(c).alias(s) for c, s in zip(seen, size)))
    sizes = sizes.select("grams", "buckets", "fold", *_of_others(size, "grams", "buckets"))
    priors = texts.groupBy("fold").agg(*per_label(texts_of)).select("fold", *_of_others(texts_of))

    likelihoods = [F.sum(f"score{i}_{j}").alias(f"score{i}_{j}") for i, j in choices]
    summed = (
        features.join(F.broadcast(known), ["grams", "buckets", "bucket", "fold"])
        .groupBy("grams", "buckets", "fold", "label", "text", "n")
        .agg(F.count(F.lit(1)).alias("length"), *likelihoods)
        .join(F.broadcast(sizes), ["grams", "buckets", "fold"])
        .join(F.broadcast(priors), "fold")
    )

    def score(i: int, j: int) -> Column:
        s, trained = smoothing[j], sum((F.col(c) for c in texts_of), F.lit(0))
        classes = sum((F.when(F.col(c) > 0, 1).otherwise(0) for c in texts_of), F.lit(0))
        prior = F.log((F.col(texts_of[i]) + s) / (trained + classes * s))
        value = prior + F.col(f"score{i}_{j}") - F.col("length") * F.log(F.col(size[i]) + F.col("buckets") * s)
        # A label that no other part has can't be predicted.
        return F.when(F.col(texts_of[i]) > 0, F.struct(value.alias("score"), F.lit(-labels[i]).alias("label")))

    right = [
        F.sum(F.when(-F.array_max(F.array(*(score(i, j) for i in range(len(labels)))))["label"] == F.col("label"), F.col("n")))
        for j in range(len(smoothing))
    ]
    return {
        (r[0], r[1], s): (r[2], correct or 0)
        for r in summed.groupBy("grams", "buckets").agg(F.sum("n"), *right).collect()
        for s, correct in zip(smoothing, r[3:])
    }
