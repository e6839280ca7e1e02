"""Tables written one micro-batch at a time, read back with plain queries.

Each batch overwrites its own `batch_id=N` folder, so writing a batch again
(after a restart, say) leaves the table as it was. Readers combine the
folders: the latest row per key for posts, a sum for volume and hashtag
counts, the latest repost total per original. Ranking happens on read,
because per-batch top-k lists cannot be merged. A reader running during a
write may see that batch half-written; point the writers at a transactional
table format where readers need isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwatch.operators.conversation import merge_repost_totals
from postwatch.operators.posts import merge_posts
from postwatch.operators.trends import top_hashtags, trend_maps
from postwatch.operators.volume import merged_sketches
from postwatch.schema import ENRICHED_POST

BATCH = T.StructField("batch_id", T.LongType())


class BatchTable:
    """A folder of `batch_id=N` Parquet parts sharing one schema."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def create(self) -> "BatchTable":
        """Create the table folder if missing (readable while still empty)."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            fs.mkdirs(path)
        return self

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace batch `batch_id` with `df`'s rows; columns of the schema
        that `df` lacks are written as nulls."""
        cols = [
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in self.schema.fields
        ]
        df.select(*cols).write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")

    def read(self, before: int | None = None) -> DataFrame:
        """All batches, or those with `batch_id < before`, with `batch_id`."""
        schema = T.StructType(self.schema.fields + [BATCH])
        df = self.spark.read.schema(schema).parquet(self.path)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df


class PostTable:
    """The post table: an optional stored base plus enriched post batches."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.batches = BatchTable(spark, path, ENRICHED_POST)
        self.base = base

    def create(self) -> "PostTable":
        self.batches.create()
        return self

    def write(self, enriched: DataFrame, batch_id: int) -> None:
        self.batches.write(enriched, batch_id)

    def deliveries(self) -> DataFrame:
        """Every enriched post row written, one per delivery."""
        return self.batches.read()

    def history(self, before: int | None = None) -> DataFrame:
        """`(user_id, tweet_id, created_at)` of stored posts and of batches
        before `before`."""
        rows = self.batches.read(before).select("user_id", "tweet_id", "created_at")
        if self.base is not None:
            rows = self.base.select("user_id", "tweet_id", "created_at").unionByName(rows)
        return rows

    def latest(self, keep_arrival: bool = False) -> DataFrame:
        """One row per key: the latest write, or the stored row if none."""
        return merge_posts(self.base, self.batches.read(), keep_arrival)

    def compact(self, target: str, batches_path: str) -> "PostTable":
        """Fold the stored base and every batch into one table at `target`;
        the returned table has that as its base and new batches go to
        `batches_path`. Readers then merge only what arrived since, instead
        of every batch ever written."""
        self.latest(keep_arrival=True).write.mode("errorifexists").parquet(target)
        spark = self.batches.spark
        return PostTable(spark, batches_path, base=spark.read.parquet(target)).create()


VOLUME = T.StructType([T.StructField("date", T.TimestampType()), T.StructField("count", T.LongType())])
AUTHOR_SKETCHES = T.StructType([T.StructField("date", T.TimestampType()), T.StructField("authors", T.BinaryType())])
TAG_COUNTS = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("hashtag", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
REPOST_TOTALS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("tweet_id", T.LongType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("last_at", T.TimestampType()),
        T.StructField("last_id", T.LongType()),
    ]
)
QUARANTINE = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("raw_created_at", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


class VolumeTable(BatchTable):
    """Per-minute post counts; each batch adds its partial counts."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, VOLUME)

    def totals(self) -> DataFrame:
        return self.read().groupBy("date").agg(F.sum("count").cast("long").alias("count"))


class AuthorTable(BatchTable):
    """A sketch of each minute's distinct authors; each batch adds its own."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, AUTHOR_SKETCHES)

    def minutes(self) -> DataFrame:
        return merged_sketches(self.read(), "date")


class TrendTable(BatchTable):
    """Per-minute hashtag counts of each batch; ranked only when read."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, TAG_COUNTS)

    def counts(self) -> DataFrame:
        return self.read().groupBy("date", "hashtag").agg(F.sum("count").cast("long").alias("count"))

    def maps(self, k: int | None = 10) -> DataFrame:
        return trend_maps(top_hashtags(self.counts(), k))


class RepostTable(BatchTable):
    """Latest repost total per original within each batch."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, REPOST_TOTALS)

    def totals(self) -> DataFrame:
        return merge_repost_totals(self.read().drop("batch_id"))


class QuarantineTable(BatchTable):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, QUARANTINE)


class UpdatesTable:
    """Rows a streaming aggregation emits in update mode, one folder per
    batch; the final state is each key's row from the latest batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str]):
        self.table = BatchTable(spark, path, schema)
        self.keys = keys

    def create(self) -> "UpdatesTable":
        self.table.create()
        return self

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.table.write(df, batch_id)

    def final(self) -> DataFrame:
        values = [f.name for f in self.table.schema.fields if f.name not in self.keys]
        latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
        return self.table.read().groupBy(*self.keys).agg(latest).select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in values])
