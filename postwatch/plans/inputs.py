"""The monitor's inputs in one data folder, and the frames shared by jobs.

A data folder holds `statuses`, `post_store`, `training_lines`,
`lexicon_lines` and `watch_terms`, one Parquet table each.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.config import WatchConfig
from postwatch.operators.filters import on_topic
from postwatch.sources.labelled import parse_labelled
from postwatch.operators.sentiment import (
    lexicon_sentiment,
    lexicon_weights,
)
from postwatch.sources.lexicon import Lexicon, read_lexicon
from postwatch.session import spread
from postwatch.sources.statuses import flatten_statuses, read_landed


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return spread(self.spark.read.parquet(self.path(name)))

    @cached_property
    def config(self) -> WatchConfig:
        return WatchConfig.from_table(self.table("watch_terms"))

    @cached_property
    def lexicon_entries(self) -> DataFrame:
        return read_lexicon(self.table("lexicon_lines"))

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon.from_entries(self.lexicon_entries)

    def with_sentiment(self, df: DataFrame, fold: bool = False) -> DataFrame:
        """Add `score` and `sentiment`."""
        return lexicon_sentiment(df, self.lexicon, fold=fold)

    def with_weights(self, df: DataFrame) -> DataFrame:
        """Add `pos_weight` and `neg_weight`."""
        return lexicon_weights(df, self.lexicon)

    def statuses(self, keep_raw_time: bool = False) -> DataFrame:
        """Flattened statuses, every landed row."""
        landed = spread(read_landed(self.spark, self.path("statuses")))
        return flatten_statuses(landed, keep_raw_time=keep_raw_time)

    def on_topic(self) -> DataFrame:
        return on_topic(self.statuses(), self.config)

    def posts(self) -> DataFrame:
        return self.on_topic().where(~F.col("is_retweet"))

    def reposts(self) -> DataFrame:
        return self.on_topic().where(F.col("is_retweet"))

    def post_store(self) -> DataFrame:
        return self.table("post_store")

    def known(self) -> DataFrame:
        """`(user_id, tweet_id, created_at)` of on-topic posts and stored posts."""
        cols = ["user_id", "tweet_id", "created_at"]
        return self.posts().select(*cols).unionByName(self.post_store().select(*cols))

    def labelled(self) -> DataFrame:
        return parse_labelled(self.table("training_lines"))
