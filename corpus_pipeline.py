"""A corpus cleaned and packed for training, in stages.

Each stage takes (spark, docs, folder), works on all that the one before kept,
and returns the documents that stay; the last returns their places in training
sequences. `run` writes the output of every stage as Parquet and reads it back,
so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwatch.llm import decontamination, exact_dedup, jobs, near_dedup, toxicity
from postwatch.llm.common import materialized, table_path


def numbered(docs: DataFrame) -> DataFrame:
    """Documents read from files, with a number of their own for every row in `row`.

    Ids may be null or repeat, so stages decide about rows. A row's number is its
    place in its file after all rows of the files before it; it stays the same
    however the files are dealt to tasks.
    """
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("n"))
    files = materialized(files.select("_file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before")), "files")
    # One small row for each file.
    return placed.join(F.broadcast(files), "_file").select(*docs.columns, (F.col("_before") + F.col("_place")).alias("row"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The numbered documents that aren't among the (few) dropped ones, without their numbers."""
    return docs.join(materialized(dropped.select("row"), "dropped"), "row", "left_anti").drop("row")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic."""
    rows = numbered(docs)
    scored = toxicity.score_toxicity(rows, jobs.toxicity_model(spark, docs, folder), id_col="row")
    return without(rows, scored.where(F.col("score") >= jobs.TOXIC_FROM))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    rows = numbered(docs)
    return without(rows, exact_dedup.deduplicate(rows, jobs.new_digest_index(spark), id_col="row").where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80 % alike."""
    rows = numbered(docs)
    return without(rows, near_dedup.find_near_duplicates(rows, percent=80, shingle_words=5, id_col="row").where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    rows, benchmark = numbered(docs), spark.read.parquet(table_path(folder, "benchmark"))
    return without(rows, decontamination.find_benchmark_leaks(rows, benchmark, id_col="row"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return jobs.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to a folder's documents."""
    docs = jobs.documents(spark, folder)
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
