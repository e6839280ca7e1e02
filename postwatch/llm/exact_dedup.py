"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch of new
documents is reduced to one row per digest, anti-joined with the index by
sort-merge (the index side needs no shuffle), and what is new is appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.llm.common import lower_ascii, materialized, text_or_empty


class DigestIndex:
    """The digests of all texts seen so far, each with the id of its kept row.

    `path` must be on storage that every executor reaches. Opening a path that
    already holds an index continues it; `buckets` must then be unchanged.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 64):
        self.spark, self.name = spark, name
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{name}` (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        self.buckets = buckets

    def entries(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, entries: DataFrame) -> None:
        """Add digests that the index doesn't hold yet, one file per bucket."""
        entries.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def text_digest(text: str = "text"):
    """SHA-256 (lower-case hex) of the text with A-Z lower-cased; null counts as empty."""
    return F.sha2(lower_ascii(text_or_empty(text)).cast("binary"), 256)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark every document as kept or as a copy, and add new texts to the index.

    Returns one row per input row: the id, `keep_id` (the row that stays for
    this text), `group_size` (rows of this batch with the text), `kept` and
    `text_sha256`. Among equal texts of a batch the largest id stays; a text
    that the index already holds keeps the id recorded there, so handing in a
    batch again gives the same answer. Null and empty texts are equal. A row
    without an id is a copy of any row with one, and is kept only if the index
    has no id for its text. Other columns are ignored; an empty table gives an
    empty result.
    """
    rows = materialized(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest")), "digests")
    groups = rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    index.append(groups.join(index.entries().hint("merge"), "digest", "left_anti"))
    # Written before the last join: both of its sides are then shuffled, so
    # Spark can split the partition of a text that very many rows share.
    labels = materialized(
        groups.drop("keep_id").join(index.entries().hint("merge"), "digest").select("digest", "keep_id", "group_size"),
        "digest-groups",
    )
    return rows.join(labels, "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
