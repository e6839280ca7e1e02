"""Posts to the brand that no brand account answers in time, found while the stream runs.

Each micro-batch is judged with a few joins. A post addressed to a brand account waits
until it is answered or its time is over; then it is dropped or escalated. What later
batches need stays in tables beside the escalated posts: the posts still waiting, the
brand's answers (they may arrive before their post) and the newest creation time.

The clock is the newest creation time that the stream has shown, not Spark's watermark:
a part of all statuses arrives late and would be dropped.

Every table has a folder for each batch and a batch reads only earlier ones. So a batch
that runs again after a restart writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwatch.config import WatchConfig
from postwatch.operators.filters import is_on_topic
from postwatch.operators.support import addresses
from postwatch.sinks.tables import BatchTable

_POST = [
    T.StructField("tweet_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
]
#: Open posts of a batch: escalated in it, or waiting on.
OPEN_POST = T.StructType([*_POST, T.StructField("escalated", T.BooleanType())])
ANSWER = T.StructType([T.StructField("tweet_id", T.LongType()), T.StructField("answered_at", T.TimestampType())])
CLOCK = T.StructType([T.StructField("newest", T.TimestampType())])


def brand_answers(posts: DataFrame, brand: DataFrame) -> DataFrame:
    """`(tweet_id, answered_at)`: when accounts in `brand` (user_id) replied to each post."""
    answers = posts.where("reply_id > 0 AND created_at IS NOT NULL").join(brand, "user_id", "left_semi")
    return answers.select(F.col("reply_id").alias("tweet_id"), F.col("created_at").alias("answered_at")).distinct()


class Escalations:
    """Escalated posts under one folder, with what the next micro-batches need to know.

    A post waits if it is on topic, addresses one of the tracked names and isn't by an
    account in `brand` (user_id). An answer is a brand account's post that replies to it,
    on topic or not, created 0 to `within_seconds` after it; `known_answers` (tweet_id,
    answered_at) holds older ones. A post's time is over once the stream has shown a
    creation time beyond it. Each id is escalated at most once.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        config: WatchConfig,
        brand: DataFrame,
        known_answers: DataFrame,
        within_seconds: int = 3600,
    ):
        self.posts = BatchTable(spark, f"{root}/open-posts", OPEN_POST).create()
        self.answers = BatchTable(spark, f"{root}/answers", ANSWER).create()
        self.clock = BatchTable(spark, f"{root}/clock", CLOCK).create()
        self.config = config
        self.brand = brand
        self.known_answers = known_answers
        self.within = F.expr(f"INTERVAL {int(within_seconds)} SECONDS")

    def process_batch(self, statuses: DataFrame, batch_id: int) -> None:
        """Judge the waiting posts and those among `statuses`, a batch of flattened statuses."""
        valid = statuses.where("user_id IS NOT NULL AND created_at IS NOT NULL")
        newest = valid.agg(F.max("created_at").alias("newest")).unionByName(self.clock.read(before=batch_id).select("newest"))
        self.clock.write(newest.agg(F.max("newest").alias("newest")), batch_id)
        self.answers.write(brand_answers(valid.where(~F.col("is_retweet")), self.brand), batch_id)

        columns = [f.name for f in _POST]
        new = valid.where(~F.col("is_retweet") & is_on_topic(self.config) & addresses(self.config.track))
        new = new.join(self.brand, "user_id", "left_anti").select(*columns)
        earlier = self.posts.read(before=batch_id)
        waiting = earlier.where((F.col("batch_id") == batch_id - 1) & ~F.col("escalated")).select(*columns)
        # Copies of a post count as one, created when the first of them was.
        first = F.min(F.struct("created_at", "user_id")).alias("first")
        posts = new.unionByName(waiting).groupBy("tweet_id").agg(first).select("tweet_id", "first.*")
        posts = posts.join(earlier.where("escalated").select("tweet_id"), "tweet_id", "left_anti")

        answers = self.answers.read(before=batch_id + 1).select("tweet_id", "answered_at").unionByName(self.known_answers)
        answers = answers.withColumnRenamed("tweet_id", "answered_id")
        in_time = F.col("answered_at").between(F.col("created_at"), F.col("created_at") + self.within)
        still_open = posts.join(answers, (F.col("tweet_id") == F.col("answered_id")) & in_time, "left_anti")
        now = self.clock.read().where(F.col("batch_id") == batch_id).select("newest")
        over = F.coalesce(F.col("newest") > F.col("created_at") + self.within, F.lit(False))
        self.posts.write(still_open.crossJoin(F.broadcast(now)).withColumn("escalated", over), batch_id)

    def escalated(self) -> DataFrame:
        """`(tweet_id, user_id, created_at)` of every escalated post."""
        return self.posts.read().where("escalated").select(*(f.name for f in _POST))
