"""Sources: the same statuses landed as JSON or Parquet, batch or stream,
word lists from text files, the labelled file from text."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from builders import data_dir
from postwatch.session import new_work_dir
from postwatch.sources.labelled import read_labelled_text
from postwatch.sources.lexicon import read_word_files
from postwatch.sources.statuses import read_landed, read_statuses


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_json_landing_reads_like_parquet(spark):
    source = f"{data_dir('sf0.001')}/statuses.parquet"
    target = new_work_dir(spark, "json-landing")
    # Spark's JSON writer keeps milliseconds unless told otherwise.
    read_landed(spark, source).write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(target)
    from_parquet = read_statuses(spark, source)
    from_json = read_statuses(spark, target, fmt="json")
    assert bag(from_json) == bag(from_parquet)


def test_stream_read_equals_batch_read(spark):
    source = f"{data_dir('sf0.001')}/statuses.parquet"
    landing = new_work_dir(spark, "stream-landing")
    read_landed(spark, source).repartition(3).write.parquet(landing)
    out = new_work_dir(spark, "stream-read")
    stream = read_statuses(spark, landing, streaming=True, max_files_per_trigger=1)
    assert stream.isStreaming
    query = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", out + "-checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert bag(spark.read.parquet(out)) == bag(read_statuses(spark, source))


def test_word_files_load_as_entries(spark, tmp_path):
    folder = tmp_path / "lists"
    folder.mkdir()
    # The word lists are made up for the test.
    (folder / "pos.txt").write_text("merci\nsuper\nmerci\nSuper\nparfait \n", encoding="utf-8")
    (folder / "neg.txt").write_text("nul\n\npanne\n", encoding="utf-8")
    (folder / "stop.txt").write_text("le\nla\n", encoding="utf-8")
    entries = read_word_files(spark, str(folder / "pos.txt"), str(folder / "neg.txt"), str(folder / "stop.txt"))
    assert bag(entries) == sorted(
        [("merci", "positive"), ("super", "positive"), ("Super", "positive"), ("parfait ", "positive"),
         ("nul", "negative"), ("", "negative"), ("panne", "negative"), ("le", "stop"), ("la", "stop")],
        key=repr,
    )


def test_labelled_text_file(spark, tmp_path):
    path = tmp_path / "train.csv"
    # Lines made up for the test: a header, a repeated header, a text with ';'.
    path.write_text("id;polarite;texte\n1;1;super;vraiment\nid;polarite;texte\n2;0;nul\n3;x;y\n", encoding="utf-8")
    rows = read_labelled_text(spark, str(path)).orderBy("line_no").collect()
    assert [(r["id"], r["label"], r["text"]) for r in rows] == [(1, 1.0, "super;vraiment"), (2, 0.0, "nul")]
    assert rows[0]["line_no"] < rows[1]["line_no"]
    assert os.path.exists(path)


def test_json_payloads_parse_with_the_fixed_schema(spark):
    from postwatch.sources.statuses import flatten_statuses, parse_payloads

    source = f"{data_dir('sf0.001')}/statuses.parquet"
    landed = read_landed(spark, source)
    payloads = landed.select(
        F.to_json(F.struct(*landed.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("value")
    )
    assert bag(flatten_statuses(parse_payloads(payloads))) == bag(read_statuses(spark, source))
