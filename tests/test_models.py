"""Labelled-file parsing, features, split and models."""

from __future__ import annotations

import math
import time

from builders import data_dir
from postwatch.plans import jobs
from postwatch.sources.labelled import parse_labelled


def lines(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "line_no long, line string")


def test_labelled_lines_split_at_first_two_separators(spark):
    raw = ["id;polarite;texte", "1;1;a;b", "id;polarite;texte", "2;1;", "", "3;positif;x", "4;1.0;ok\r", "x;0;t", "5;1"]
    got = {r["line_no"]: (r["id"], r["label"], r["text"]) for r in parse_labelled(lines(spark, raw)).collect()}
    assert got == {1: (1, 1.0, "a;b"), 6: (4, 1.0, "ok\r"), 7: (None, 0.0, "t")}


def test_saved_model_scores_the_same_after_reload(spark):
    folder = data_dir("sf0.001")
    scored = jobs.score_batch(spark, folder).select("line_no", "label", "prediction", "text")
    reloaded = jobs.score_with_saved_model(spark, folder)
    assert sorted(tuple(r) for r in scored.collect()) == sorted(tuple(r) for r in reloaded.collect())


def test_training_job_is_reproducible(spark):
    folder = data_dir("sf0.001")
    a = jobs.train_nb_sentiment(spark, folder).first()
    b = jobs.train_nb_sentiment(spark, folder).first()
    assert (a["n_test"], a["correct"], a["accuracy"]) == (b["n_test"], b["correct"], b["accuracy"])
    assert a["model_path"] != b["model_path"]
    assert a["accuracy"] >= a["majority_rate"]
