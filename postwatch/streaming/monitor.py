"""The monitor: one stream of statuses fanned out to every table.

For each micro-batch:

1. unusable statuses go to the quarantine table;
2. on-topic statuses are kept (language, brand terms, blocked terms);
3. posts are enriched (entities, sentiment, reply latency against the post
   table's history plus the batch itself) and written to the post table;
4. per-minute post counts go to the volume table;
5. per-minute hashtag counts (posts and reposts) go to the trend table;
6. the latest repost total per original goes to the repost table.

Every write replaces the batch's own folder, so a batch replayed after a
restart from the checkpoint changes nothing. Readers of the tables apply
repost totals and rank hashtags on read, so arrival order of originals and
reposts does not matter.

With `compact_every=k`, every k-th batch folds the post, volume, trend and
repost tables into a new generation folder, written as a single batch, and
then switches a small pointer file to it. Readers and later batches then
touch one folded batch plus the batches since, instead of every batch ever
written. A batch replayed after the switch is already folded and is
skipped; one replayed before it is simply rewritten and folded again.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwatch.config import WatchConfig
from postwatch.operators.conversation import latest_repost_totals, refresh_repost_counts
from postwatch.operators.filters import on_topic
from postwatch.operators.posts import apply_repost_counts, enrich_posts
from postwatch.operators.trends import explode_hashtags, minute_tag_counts
from postwatch.operators.volume import post_volume
from postwatch.schema import POST_COLUMNS
from postwatch.sinks.tables import PostTable, QuarantineTable, RepostTable, TrendTable, VolumeTable
from postwatch.sources.lexicon import Lexicon
from postwatch.sources.statuses import quarantined_statuses

BatchHook = Callable[[int, DataFrame], None]

# The tables a monitor keeps; a job that needs fewer can name them.
OUTPUTS = ("quarantine", "posts", "volume", "trends", "reposts")


class Monitor:
    """Post, volume, trend, repost and quarantine tables under one folder."""

    def __init__(
        self,
        spark: SparkSession,
        config: WatchConfig,
        lexicon: Lexicon,
        root: str,
        stored_posts: DataFrame | None = None,
        after_write: BatchHook | None = None,
        lookback_seconds: int | None = None,
        outputs: tuple[str, ...] = OUTPUTS,
        compact_every: int | None = None,
    ):
        self.spark = spark
        self.config = config
        self.lexicon = lexicon
        self.root = root.rstrip("/")
        self.stored = _stored(stored_posts)
        self.compact_every = compact_every
        self.generation, self.folded_through = self._read_pointer()
        self._open_generation()
        self.quarantine = QuarantineTable(spark, f"{self.root}/quarantine").create()
        self.after_write = after_write
        self.lookback_seconds = lookback_seconds
        unknown = set(outputs) - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs: {sorted(unknown)}")
        self.outputs = set(outputs)

    # ------------------------------------------------------------ generations

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _read_pointer(self) -> tuple[int, int]:
        """(generation, last batch folded into it) from the newest readable
        marker under `_generations`; (0, -1) for a new monitor."""
        jvm, fs = self._fs()
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_generations")
        best = (0, -1)
        if not fs.exists(folder):
            return best
        for status in fs.listStatus(folder):
            stream = fs.open(status.getPath())
            try:
                text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            try:
                state = json.loads(text)
            except ValueError:
                continue
            best = max(best, (int(state["generation"]), int(state["folded_through"])))
        return best

    def _write_pointer(self, generation: int, folded_through: int) -> None:
        """Add the marker of a finished generation (markers are never
        rewritten; the newest readable one wins)."""
        jvm, fs = self._fs()
        marker = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_generations/{generation:09d}.json")
        out = fs.create(marker, True)
        try:
            out.write(bytearray(json.dumps({"generation": generation, "folded_through": folded_through}), "utf-8"))
        finally:
            out.close()

    def _open_generation(self) -> None:
        folder = f"{self.root}/gen={self.generation}"
        base = self.stored if self.generation == 0 else None
        self.posts = PostTable(self.spark, f"{folder}/posts", base=base).create()
        self.volume = VolumeTable(self.spark, f"{folder}/volume").create()
        self.trends = TrendTable(self.spark, f"{folder}/trends").create()
        self.reposts = RepostTable(self.spark, f"{folder}/reposts").create()

    def _compact(self, batch_id: int) -> None:
        """Fold every batch up to `batch_id` into the next generation."""
        folded = {
            "posts": self.posts.latest(keep_arrival=True),
            "volume": self.volume.totals(),
            "trends": self.trends.counts(),
            "reposts": self.reposts.totals(),
        }
        self.generation += 1
        self._open_generation()
        for table, df in zip((self.posts, self.volume, self.trends, self.reposts), folded.values()):
            table.write(df, batch_id)
        self._write_pointer(self.generation, batch_id)
        self.folded_through = batch_id

    # ------------------------------------------------------------ batches

    def process_batch(self, statuses: DataFrame, batch_id: int, stage_as_table: bool = False) -> None:
        """Write one batch of flattened statuses (with `raw_created_at`).

        The on-topic rows are filtered once and shared by the four outputs
        that read them: kept in memory for a micro-batch, or, with
        `stage_as_table` (a whole archive in one run), written once to a
        staging table under the monitor's folder and read back.
        """
        if batch_id <= self.folded_through:
            return
        if "quarantine" in self.outputs:
            self.quarantine.write(quarantined_statuses(statuses), batch_id)
        topical = on_topic(statuses, self.config).drop("raw_created_at")
        if stage_as_table:
            staged = f"{self.root}/_staged/batch_id={int(batch_id)}"
            topical.write.mode("overwrite").parquet(staged)
            topical = self.spark.read.parquet(staged)
        else:
            topical = topical.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            posts = topical.where(~F.col("is_retweet"))
            if "posts" in self.outputs:
                self.posts.write(self._enriched(posts, batch_id), batch_id)
            if "volume" in self.outputs:
                self.volume.write(post_volume(posts), batch_id)
            if "trends" in self.outputs:
                self.trends.write(minute_tag_counts(explode_hashtags(topical)), batch_id)
            if "reposts" in self.outputs:
                self.reposts.write(latest_repost_totals(topical.where(F.col("is_retweet"))), batch_id)
            if self.after_write is not None:
                self.after_write(batch_id, self.posts.batches.read().where(F.col("batch_id") == batch_id))
        finally:
            if not stage_as_table:
                topical.unpersist()
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self._compact(batch_id)

    def _enriched(self, posts: DataFrame, batch_id: int) -> DataFrame:
        return enrich_posts(posts, self.lexicon, self._parents(posts, batch_id), self.lookback_seconds)

    def _parents(self, posts: DataFrame, batch_id: int) -> DataFrame:
        """Known posts a reply of this batch may answer: the stored table and
        earlier batches, narrowed to the ids the batch replies to, plus the
        batch's own posts.

        With `lookback_seconds`, history is also cut to posts created no
        earlier than the batch's oldest reply minus the look-back, a filter
        that reaches the scans and skips files whose creation times are all
        older. The look-back of each single reply is applied when it is matched.
        """
        wanted = posts.where(F.col("reply_id").isNotNull()).select(F.col("reply_id").alias("tweet_id")).distinct()
        history = self.posts.history(before=batch_id)
        if self.lookback_seconds is not None:
            oldest = posts.where(F.col("reply_id").isNotNull()).agg(F.min("created_at")).first()[0]
            if oldest is not None:
                floor = F.lit(oldest) - F.expr(f"INTERVAL {int(self.lookback_seconds)} SECONDS")
                history = history.where(F.col("created_at") >= floor)
        history = history.join(wanted, "tweet_id", "left_semi")
        return history.unionByName(posts.select("user_id", "tweet_id", "created_at"))

    def start(
        self,
        stream: DataFrame,
        checkpoint: str,
        available_now: bool = False,
        name: str | None = None,
    ) -> StreamingQuery:
        """Run the monitor on a stream of flattened statuses.

        The trigger is the configured interval (5 s by default); with
        `available_now`, the stream processes what has landed, in as many
        batches as the source's per-trigger limit makes, and stops.
        """
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        if name:
            writer = writer.queryName(name)
        if available_now:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.config.trigger_interval)
        return writer.start()

    def post_table(self) -> DataFrame:
        """The post table as readers see it, repost totals applied."""
        table = self.posts.latest()
        refreshed = refresh_repost_counts(self.reposts.totals(), table)
        return apply_repost_counts(table, refreshed)


def _stored(stored: DataFrame | None) -> DataFrame | None:
    if stored is None:
        return None
    return stored.select(*POST_COLUMNS)


def drain(query: StreamingQuery) -> None:
    """Wait until a query has processed everything landed so far, then stop
    it. A query started with `availableNow` stops by itself; errors raised in
    a batch surface here."""
    try:
        query.processAllAvailable()
    except Exception:
        if query.isActive:
            raise
    query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
