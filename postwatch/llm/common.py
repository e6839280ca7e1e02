"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.session import new_work_dir


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


#: Bytes of text that Spark hands to a Python worker at a time.
ARROW_BATCH = "4m"


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Bound Arrow batches by bytes: ten thousand documents, the usual limit, can be any size."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, ARROW_BATCH)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    Later steps then start from files that survive lost executors, and read
    them as often as they need without repeating the work.
    """
    path = new_work_dir(df.sparkSession, name)
    with small_arrow_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of a few numbers that may be sent to every executor, some 150 MB.
BROADCAST_ROWS = 3_000_000


def sent_if_small(rows: DataFrame) -> DataFrame:
    """Rows of a few numbers, marked for a broadcast join if there are at most `BROADCAST_ROWS`.

    The other side then needs no shuffle. Larger ones are joined by a shuffle as usual.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices_by_bytes(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about `limit` bytes of `column`.

    A single text above the limit gets a slice of its own.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def sample_rows(df: DataFrame, key: str, most: int) -> DataFrame:
    """At most `most` rows, chosen by a hash of `key`: the same rows on every run.

    Only keys are sorted; the rows then come from one scan.
    """
    chosen = df.select(key).where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(most)
    return df.join(F.broadcast(chosen.distinct()), key, "left_semi")
