"""Landed statuses: read (batch or stream), flatten, validate.

The live receiver is replaced by landed files: JSON lines or Parquet in the
nested layout the network sends. Both reads use the same explicit schema, and
the same flattening, so a stream's micro-batches add up to the batch result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.functions.timefmt import parse_created_at
from postwatch.schema import LANDED_STATUS, STATUS_COLUMNS

def _empty() -> Column:
    return F.array().cast("array<string>")


def entity_texts(items: Column, field: str) -> Column:
    """One field of each entity struct, in order with repeats.

    A missing list gives an empty array and null elements are dropped, so an
    empty entity list never turns into `[""]` and a URL holding a comma stays
    whole.
    """
    values = F.transform(items, lambda item: item[field])
    return F.coalesce(F.filter(values, lambda v: v.isNotNull()), _empty())


def flatten_statuses(landed: DataFrame, keep_raw_time: bool = False) -> DataFrame:
    """One typed status row per landed row; exact copies stay.

    `reply_id` is the replied-to id when above 0, else null. With
    `keep_raw_time`, the original creation-time text is kept as
    `raw_created_at` for validation.
    """
    entities = F.col("entities")
    reply = F.col("in_reply_to_status_id")
    columns = [
        F.col("id").alias("tweet_id"),
        F.col("user.id").alias("user_id"),
        F.col("user.screen_name").alias("user_screen_name"),
        F.col("text").alias("body"),
        F.col("lang"),
        parse_created_at(F.col("created_at")).alias("created_at"),
        F.col("favorite_count"),
        F.col("retweet_count"),
        F.when(reply > 0, reply).alias("reply_id"),
        entity_texts(entities["user_mentions"], "screen_name").alias("user_mentions"),
        entity_texts(entities["hashtags"], "text").alias("hashtags"),
        entity_texts(entities["urls"], "expanded_url").alias("urls"),
        F.col("retweeted_status").isNotNull().alias("is_retweet"),
        F.col("retweeted_status.id").alias("retweeted_id"),
        F.col("retweeted_status.user.id").alias("retweeted_user_id"),
        F.col("retweeted_status.retweet_count").alias("retweeted_count"),
        F.col("received_at"),
    ]
    if keep_raw_time:
        columns.append(F.col("created_at").alias("raw_created_at"))
    return landed.select(*columns)


def read_landed(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed nested statuses with the fixed schema, as a batch or a stream.

    `fmt="json"` reads JSON lines; a source with a `value` column (text
    payloads) can be passed through `from_json(value, LANDED_STATUS)` instead.
    """
    if streaming:
        reader = spark.readStream.schema(LANDED_STATUS).format(fmt)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(path)
    return spark.read.schema(LANDED_STATUS).format(fmt).load(path)


def parse_payloads(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Landed statuses from a source of JSON text payloads (a message bus,
    a socket, text files): each `value` parsed with the fixed schema.

    Works on batch and streaming frames alike; an unparsable payload gives a
    row of nulls, which validation then quarantines.
    """
    parsed = F.from_json(F.col(value_col).cast("string"), LANDED_STATUS)
    return messages.select(parsed.alias("_status")).select("_status.*")


def read_statuses(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    keep_raw_time: bool = False,
) -> DataFrame:
    """Read landed statuses and flatten them to the typed status row."""
    landed = read_landed(spark, path, fmt, streaming, max_files_per_trigger)
    return flatten_statuses(landed, keep_raw_time=keep_raw_time)


def quarantine_reason() -> Column:
    """Why a status cannot be used: unreadable creation time, then no author."""
    return (
        F.when(F.col("created_at").isNull(), F.lit("bad_created_at"))
        .when(F.col("user_id").isNull(), F.lit("no_author"))
    )


def valid_statuses(statuses: DataFrame) -> DataFrame:
    """Statuses whose creation time and author can be read, unchanged."""
    return statuses.where(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())


def quarantined_statuses(statuses: DataFrame) -> DataFrame:
    """One row per unusable status with its reason and raw creation time.

    `statuses` must carry `raw_created_at` (see `flatten_statuses`).
    """
    return (
        statuses.withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select("tweet_id", "received_at", "raw_created_at", "reason")
    )


def status_columns(df: DataFrame) -> DataFrame:
    return df.select(*STATUS_COLUMNS)
