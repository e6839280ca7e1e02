"""Explicit schemas for every table the monitor reads or writes.

Nothing is inferred: landed statuses, the post table and the side tables all
have fixed layouts, so streams and batch reads agree column for column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A status as the social network delivers it (the public v1.1 JSON layout,
# limited to the fields the monitor reads).
LANDED_STATUS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("favorite_count", T.IntegerType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("in_reply_to_status_id", T.LongType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("screen_name", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "entities",
            T.StructType(
                [
                    T.StructField(
                        "user_mentions",
                        T.ArrayType(T.StructType([T.StructField("screen_name", T.StringType())])),
                    ),
                    T.StructField(
                        "hashtags",
                        T.ArrayType(T.StructType([T.StructField("text", T.StringType())])),
                    ),
                    T.StructField(
                        "urls",
                        T.ArrayType(T.StructType([T.StructField("expanded_url", T.StringType())])),
                    ),
                ]
            ),
        ),
        T.StructField(
            "retweeted_status",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("retweet_count", T.IntegerType()),
                    T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
                ]
            ),
        ),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Columns of a flattened status, in order.
STATUS_COLUMNS = [
    "tweet_id",
    "user_id",
    "user_screen_name",
    "body",
    "lang",
    "created_at",
    "favorite_count",
    "retweet_count",
    "reply_id",
    "user_mentions",
    "hashtags",
    "urls",
    "is_retweet",
    "retweeted_id",
    "retweeted_user_id",
    "retweeted_count",
    "received_at",
]

# The stored post record, keyed by (user_id, tweet_id).
POST = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("tweet_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("user_screen_name", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("favorite_count", T.IntegerType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("reply_id", T.LongType()),
        T.StructField("response_time", T.StringType()),
        T.StructField("user_mentions", T.ArrayType(T.StringType())),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("urls", T.ArrayType(T.StringType())),
        T.StructField("sentiment", T.StringType()),
    ]
)
POST_COLUMNS = [f.name for f in POST.fields]

# What readers of the post table see: the record minus the entity lists.
SNAPSHOT_COLUMNS = [
    "user_id",
    "tweet_id",
    "body",
    "created_at",
    "favorite_count",
    "retweet_count",
    "reply_id",
    "response_time",
    "sentiment",
]

# An enriched post as one micro-batch writes it: the record plus latency in
# seconds and the arrival time that orders competing writes of one key.
ENRICHED_POST = T.StructType(
    POST.fields
    + [
        T.StructField("response_seconds", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ENRICHED_COLUMNS = [
    "tweet_id",
    "user_id",
    "body",
    "user_screen_name",
    "lang",
    "created_at",
    "favorite_count",
    "retweet_count",
    "reply_id",
    "response_seconds",
    "response_time",
    "user_mentions",
    "hashtags",
    "urls",
    "sentiment",
    "received_at",
]
