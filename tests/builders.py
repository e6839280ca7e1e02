"""Small hand-built inputs for operator tests, and the test data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.

The statuses, authors and texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from postwatch.config import WatchConfig
from postwatch.schema import LANDED_STATUS
from postwatch.sources.lexicon import Lexicon
from postwatch.sources.statuses import flatten_statuses

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=UTC)

CONFIG = WatchConfig(track=("velora", "velora_fr", "velora_aide"), languages=("fr",), blocked=("jus", "tarte"))

# A small French word list of our own.
LEXICON = Lexicon(
    positive=("merci", "super", "content", "heureux", ":)", "top"),
    negative=("volé", "nul", "panne", ":("),
    stop=("le", "la", "je", "de", "pas", "suis", "l'", "j'"),
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def data_dir(name: str) -> str:
    return f"{data_root()}/{name}"


def created(ts: dt.datetime) -> str:
    return ts.astimezone(UTC).strftime("%a %b %d %H:%M:%S +0000 %Y")


def status(
    id: int,
    text: str | None = "velora",
    at: dt.datetime | None = T0,
    user_id: int | None = 1,
    screen_name: str | None = "someone",
    lang: str | None = "fr",
    reply_to: int | None = None,
    repost_of: tuple[int, int, int] | None = None,
    entities=None,
    received: dt.datetime | None = None,
    raw_created: str | None = None,
) -> dict:
    """One landed status; `repost_of` is (original id, original author, total)."""
    return {
        "id": id,
        "text": text,
        "lang": lang,
        "created_at": raw_created if raw_created is not None else (created(at) if at else None),
        "favorite_count": 0,
        "retweet_count": 0,
        "in_reply_to_status_id": reply_to,
        "user": None if user_id is None and screen_name is None else {"id": user_id, "screen_name": screen_name},
        "entities": entities,
        "retweeted_status": None
        if repost_of is None
        else {"id": repost_of[0], "user": {"id": repost_of[1]}, "retweet_count": repost_of[2]},
        "received_at": received or (at or T0) + dt.timedelta(seconds=1),
    }


def landed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, LANDED_STATUS)


def statuses(spark: SparkSession, rows: list[dict], keep_raw_time: bool = False) -> DataFrame:
    return flatten_statuses(landed(spark, rows), keep_raw_time=keep_raw_time)
