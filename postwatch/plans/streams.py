"""Streaming jobs: the archive replayed in arrival order, drained, then read.

Each job lands the `statuses` archive as a file stream in `received_at`
order (once per archive and session), runs a Structured Streaming query over
it with a checkpoint under the shared work root, waits until everything
landed has been processed, and returns what a reader of its output table
sees. Live deployments start the same queries with the 5 s trigger instead of
draining.
"""

from __future__ import annotations

import hashlib
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwatch.ml import models
from postwatch.operators.filters import on_topic
from postwatch.operators.posts import enrich_posts
from postwatch.operators.sentiment import lexicon_sentiment
from postwatch.operators.support import brand_accounts
from postwatch.operators.trends import explode_hashtags, minute_tag_counts
from postwatch.operators.volume import post_volume
from postwatch.functions.timefmt import to_minute
from postwatch.plans.inputs import Inputs
from postwatch.schema import SNAPSHOT_COLUMNS
from postwatch.session import new_work_dir
from postwatch.sinks.tables import BatchTable, TrendTable, UpdatesTable, VolumeTable
from postwatch.sources.statuses import read_landed, read_statuses
from postwatch.streaming.escalations import Escalations, brand_answers
from postwatch.streaming.monitor import Monitor, drain
from postwatch.streaming.replay import land_in_arrival_order
from postwatch.operators.conversation import refresh_repost_counts

# The archive is replayed as REPLAY_BATCHES micro-batches. Each has at least
# FILES_PER_BATCH files, and more once files would exceed FILE_BYTES.
REPLAY_BATCHES = 8
FILES_PER_BATCH = 8
FILE_BYTES = 128 << 20
_landed: dict[tuple[str, str], tuple[str, int]] = {}


def _files(spark: SparkSession, path: str) -> tuple[str, int]:
    """A digest of all files below a path (name, time, length), and their bytes."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    digest, total = [], 0
    while found.hasNext():
        f = found.next()
        digest.append(f"{f.getPath()}:{f.getModificationTime()}:{f.getLen()}")
        total += f.getLen()
    return hashlib.sha256("\n".join(sorted(digest)).encode()).hexdigest(), total


def landing(spark: SparkSession, data_dir: str) -> tuple[str, int]:
    """The archive landed as arrival-ordered files, and how many make a
    micro-batch. Made once per session, and again when any file changes."""
    source = Inputs(spark, data_dir).path("statuses")
    digest, total = _files(spark, source)
    if (source, digest) not in _landed:
        target = new_work_dir(spark, "landing")
        per_batch = max(FILES_PER_BATCH, total // (REPLAY_BATCHES * FILE_BYTES) + 1)
        land_in_arrival_order(read_landed(spark, source), target, files=REPLAY_BATCHES * per_batch)
        _landed[source, digest] = target, per_batch
    return _landed[source, digest]


def status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened statuses as a stream, in REPLAY_BATCHES micro-batches."""
    folder, per_batch = landing(spark, data_dir)
    return read_statuses(spark, folder, streaming=True, max_files_per_trigger=per_batch, keep_raw_time=True)


def _run_monitor(
    spark: SparkSession, data_dir: str, outputs: tuple[str, ...] | None = None, live_trigger: bool = False
) -> Monitor:
    inputs = Inputs(spark, data_dir)
    root = new_work_dir(spark, "monitor")
    extra = {"outputs": outputs} if outputs else {}
    monitor = Monitor(spark, inputs.config, inputs.lexicon, root, inputs.post_store(), **extra)
    query = monitor.start(status_stream(spark, data_dir), f"{root}/_checkpoint", available_now=not live_trigger)
    drain(query)
    return monitor


def stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole monitor over the stream, on its live 5 s trigger, until the
    landed archive is processed; returns the post table afterwards."""
    return _run_monitor(spark, data_dir, live_trigger=True).post_table().select(*SNAPSHOT_COLUMNS)


class _Interrupt(RuntimeError):
    """Raised inside a batch after its writes, before Spark commits it."""


def stream_restart(spark: SparkSession, data_dir: str, stop_after: tuple[int, ...] = (1, 3)) -> DataFrame:
    """Interrupt the monitor after writing, but before committing, the given
    batches; restart each time from the same checkpoint until drained.
    Returns the volume table, which must hold no minute twice or missed."""
    inputs = Inputs(spark, data_dir)
    root = new_work_dir(spark, "monitor-restart")
    pending = list(stop_after)

    def interrupt(batch_id: int, _enriched: DataFrame) -> None:
        if pending and batch_id == pending[0]:
            pending.pop(0)
            raise _Interrupt(f"interrupted after writing batch {batch_id}")

    for _ in range(len(stop_after) + 1):
        monitor = Monitor(spark, inputs.config, inputs.lexicon, root, inputs.post_store(), after_write=interrupt)
        query = monitor.start(status_stream(spark, data_dir), f"{root}/_checkpoint", available_now=True)
        try:
            drain(query)
            break
        except Exception as exc:
            if "interrupted after writing batch" not in str(exc):
                raise
    return monitor.volume.totals()


def stream_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply latency as each batch computed it, against the post table's
    history and the batch itself; one row per post delivery."""
    monitor = _run_monitor(spark, data_dir, outputs=("posts",))
    return monitor.posts.deliveries().select("tweet_id", "received_at", "reply_id", "response_seconds")


def stream_repost_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repost totals recorded per batch, applied to the post table on read."""
    monitor = _run_monitor(spark, data_dir, outputs=("posts", "reposts"))
    return refresh_repost_counts(monitor.reposts.totals(), monitor.posts.latest())


def _topical_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return on_topic(status_stream(spark, data_dir), inputs.config).where(~F.col("is_retweet"))


def _drain_updates(agg: DataFrame, table: UpdatesTable, root: str) -> DataFrame:
    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(table.write)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return table.final()


_VOLUME = T.StructType([T.StructField("date", T.TimestampType()), T.StructField("count", T.LongType())])


def stream_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute post counts kept by a stateful streaming aggregation."""
    root = new_work_dir(spark, "stream-volume")
    agg = _topical_posts(spark, data_dir).groupBy(to_minute(F.col("created_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return _drain_updates(agg, UpdatesTable(spark, f"{root}/table", _VOLUME, ["date"]).create(), root)


def stream_sentiment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute post counts by sentiment, kept by a streaming aggregation."""
    inputs = Inputs(spark, data_dir)
    root = new_work_dir(spark, "stream-sentiment")
    scored = lexicon_sentiment(_topical_posts(spark, data_dir), inputs.lexicon)
    agg = scored.groupBy(to_minute(F.col("created_at")).alias("date"), "sentiment").agg(
        F.count(F.lit(1)).alias("count")
    )
    schema = T.StructType(
        [
            T.StructField("date", T.TimestampType()),
            T.StructField("sentiment", T.StringType()),
            T.StructField("count", T.LongType()),
        ]
    )
    return _drain_updates(agg, UpdatesTable(spark, f"{root}/table", schema, ["date", "sentiment"]).create(), root)


def stream_hashtag_windows(spark: SparkSession, data_dir: str, watermark: str = "10 minutes") -> DataFrame:
    """Sliding one-minute hashtag counts with a watermark on creation time."""
    inputs = Inputs(spark, data_dir)
    cfg = inputs.config
    root = new_work_dir(spark, "stream-hashtags")
    tags = explode_hashtags(on_topic(status_stream(spark, data_dir), cfg))
    agg = (
        tags.withWatermark("created_at", watermark)
        .groupBy(F.window("created_at", cfg.trend_window, cfg.trend_slide).alias("w"), "hashtag")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "hashtag", "count")
    )
    schema = T.StructType(
        [
            T.StructField("start", T.TimestampType()),
            T.StructField("end", T.TimestampType()),
            T.StructField("hashtag", T.StringType()),
            T.StructField("count", T.LongType()),
        ]
    )
    return _drain_updates(agg, UpdatesTable(spark, f"{root}/table", schema, ["start", "end", "hashtag"]).create(), root)


def _drain_batches(stream: DataFrame, handle, root: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    drain(query)


def stream_support_escalations(spark: SparkSession, data_dir: str, stop_after: tuple[int, ...] = ()) -> DataFrame:
    """Posts addressed to a brand account that none answered within an hour, written as their hour ends.

    The query is interrupted after writing, but before committing, the batches
    in `stop_after`, and then restarted from its checkpoint.
    """
    inputs = Inputs(spark, data_dir)
    root = new_work_dir(spark, "escalations")
    stored = inputs.post_store()
    brand_accounts(stored, inputs.config.track).write.parquet(f"{root}/brand")
    brand = spark.read.parquet(f"{root}/brand")
    brand_answers(stored, brand).write.parquet(f"{root}/stored-answers")
    known = spark.read.parquet(f"{root}/stored-answers")
    escalations = Escalations(spark, f"{root}/tables", inputs.config, brand, known)
    pending = list(stop_after)

    def judge(statuses: DataFrame, batch_id: int) -> None:
        escalations.process_batch(statuses, batch_id)
        if pending and batch_id == pending[0]:
            pending.pop(0)
            raise _Interrupt(f"interrupted after writing batch {batch_id}")

    for _ in range(len(stop_after) + 1):
        try:
            _drain_batches(status_stream(spark, data_dir), judge, root)
            break
        except Exception as exc:
            if "interrupted after writing batch" not in str(exc):
                raise
    return escalations.escalated()


def accumulate_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch adds its per-minute post counts to the volume table."""
    root = new_work_dir(spark, "volume")
    table = VolumeTable(spark, f"{root}/table").create()
    _drain_batches(_topical_posts(spark, data_dir), lambda df, bid: table.write(post_volume(df), bid), root)
    return table.totals()


def write_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch stores its per-minute hashtag counts; ranking on read."""
    inputs = Inputs(spark, data_dir)
    root = new_work_dir(spark, "trends")
    table = TrendTable(spark, f"{root}/table").create()
    tags = on_topic(status_stream(spark, data_dir), inputs.config)
    _drain_batches(
        tags, lambda df, bid: table.write(minute_tag_counts(explode_hashtags(df)), bid), root
    )
    return table.maps(inputs.config.top_k)


_PREVIEW = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("tweet_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("sentiment", T.StringType()),
    ]
)


def preview_stream(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Show up to `rows` enriched posts of every micro-batch on the console.

    Nothing is stored; the rows shown (at most `rows` per batch) are
    returned with their batch id.
    """
    inputs = Inputs(spark, data_dir)
    root = new_work_dir(spark, "preview")
    stored = inputs.post_store().select("user_id", "tweet_id", "created_at")
    shown: list[tuple] = []

    def show(batch: DataFrame, batch_id: int) -> None:
        posts = on_topic(batch, inputs.config).where(~F.col("is_retweet"))
        known = stored.unionByName(posts.select("user_id", "tweet_id", "created_at"))
        head = enrich_posts(posts, inputs.lexicon, known).limit(rows).select("tweet_id", "body", "sentiment")
        taken = head.collect()
        print(f"-------- batch {batch_id}: {len(taken)} post(s) shown")
        for r in taken:
            print(f"{r['tweet_id']} {r['sentiment']}: {r['body']}")
        shown.extend((int(batch_id), r["tweet_id"], r["body"], r["sentiment"]) for r in taken)

    _drain_batches(status_stream(spark, data_dir), show, root)
    return spark.createDataFrame(shown, _PREVIEW)


_SCORED = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)


def _stream_predict(spark: SparkSession, data_dir: str, model_path: str, name: str) -> DataFrame:
    model = models.load_model(model_path)
    root = new_work_dir(spark, name)
    table = BatchTable(spark, f"{root}/table", _SCORED).create()
    texts = _topical_posts(spark, data_dir).select("tweet_id", F.col("body").alias("text"))
    scored = models.score(model, texts)
    _drain_batches(scored, table.write, root)
    return table.read().drop("batch_id")


def stream_predict_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the post stream with a saved Naive Bayes model, loaded once."""
    inputs = Inputs(spark, data_dir)
    model = models.fit(models.naive_bayes_pipeline(), inputs.labelled())
    path = models.save_model(model, f"{new_work_dir(spark, 'models')}/naive_bayes")
    return _stream_predict(spark, data_dir, path, "predict-nb")


def stream_predict_rf(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Score the post stream with the saved forest of the training job."""
    inputs = Inputs(spark, data_dir)
    rows = models.train_test_split(inputs.labelled(), seed)
    model = models.fit(models.random_forest_pipeline(), rows.where(F.col("side") == "train"))
    path = models.save_model(model, f"{new_work_dir(spark, 'models')}/random_forest")
    return _stream_predict(spark, data_dir, path, "predict-rf")
