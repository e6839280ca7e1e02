"""The corpus pipeline on a small folder with null and repeated ids."""

from __future__ import annotations

import random

import corpus_pipeline
from postwatch.llm.common import materialized
from postwatch.session import new_work_dir


def test_stages_decide_about_rows_whatever_their_ids(spark):
    # Texts are made up for the test; one invented word stands for insults.
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("aeiorstnl", k=rng.randint(3, 8))) for _ in range(400)]
    text = lambda n=60: " ".join(rng.choices(vocabulary, k=n))
    labelled = [(1000 + i, text(20) + " grumblod" * (i % 2), i % 2) for i in range(200)]
    plain, copied, edited, item = text(), text(), text(), text(30)
    near = edited.rsplit(" ", 2)[0] + " other end"
    docs = [(None, plain), (None, copied), (None, copied.upper()), (5, copied), (5, copied), (7, edited), (7, near)]
    docs += [(8, text(5) + " " + item + " " + text(5)), (None, text(20) + " grumblod" * 3), (9, None), (9, ""), (10, text(9000))]
    folder = new_work_dir(spark, "corpus")
    columns = "doc_id long, text string, lang string, row int"
    rows = [(i, t, "xx", 3) for i, t in docs + [(i, t) for i, t, _ in labelled if "grumblod" in t]]
    spark.createDataFrame(rows, columns).drop("row").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, t, "xx", 3) for i, t, _ in labelled], columns).drop("row").write.mode("append").parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, toxic) for i, _, toxic in labelled], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, kept, folder)
        assert out.columns == kept.columns
        kept = materialized(out, "kept")
    clean = {t for _, t, toxic in labelled if not toxic}
    left = [r["text"] for r in kept.collect() if r["text"] not in clean]
    assert sorted(t and t.lower() or "" for t in left if t not in (edited, near)) == sorted(["", plain, copied, docs[-1][1]])
    assert len([t for t in left if t in (edited, near)]) == 1
    places = corpus_pipeline.run(spark, folder).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in places}) == len(places) > kept.count()
