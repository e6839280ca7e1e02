"""Support follow-up: posts addressed to the brand that no brand account
has answered yet, and the share answered in time.

Brand accounts are the authors whose screen name is one of the tracked terms
(ignoring case), found from the post table itself. A post is addressed to
the brand when it mentions such a name; it is answered once a brand account
posts a reply to it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwatch.functions.text import in_set, word_tokens
from postwatch.functions.timefmt import seconds_between
from postwatch.operators.sentiment import sentiment_columns
from postwatch.sources.lexicon import Lexicon


def brand_accounts(posts: DataFrame, handles: Iterable[str]) -> DataFrame:
    """`user_id` of every author whose screen name is a tracked handle."""
    lowered = [h.lower() for h in handles]
    return posts.where(in_set(F.lower(F.col("user_screen_name")), lowered)).select("user_id").distinct()


def addresses(handles: Iterable[str]) -> Column:
    """Whether `body` has a word made of `@` and one of the handles, ignoring case."""
    names = [f"@{h.lower()}" for h in handles]
    return F.exists(word_tokens(F.col("body")), lambda t: in_set(F.lower(t), names))


def support_backlog(posts: DataFrame, handles: Iterable[str], replies: DataFrame | None = None) -> DataFrame:
    """`(tweet_id, user_id, created_at, waiting_seconds)` of unanswered posts.

    Answers are sought in `replies` (user_id, user_screen_name, reply_id): all
    statuses, as brand accounts rarely name the brand when they answer. Without
    it, only answers in the post table count.
    `posts` is the post table (one row per author and post id, with
    `user_mentions`). Waiting time runs to the newest post in the table.
    """
    lowered = [h.lower() for h in handles]
    brand = brand_accounts(posts, lowered)
    addressed = posts.where(F.exists("user_mentions", lambda m: in_set(F.lower(m), lowered))).join(
        brand, "user_id", "left_anti"
    )
    replies = posts if replies is None else replies
    brand = brand.union(brand_accounts(replies, lowered)).distinct()
    answered = (
        replies.join(brand, "user_id", "left_semi")
        .where(F.col("reply_id").isNotNull())
        .select(F.col("reply_id").alias("tweet_id"))
        .distinct()
    )
    newest = posts.agg(F.max("created_at")).first()[0]
    return addressed.join(answered, "tweet_id", "left_anti").select(
        "tweet_id",
        "user_id",
        "created_at",
        seconds_between(F.lit(newest).cast("timestamp"), F.col("created_at")).cast("long").alias("waiting_seconds"),
    )


def support_messages(posts: DataFrame, replies: DataFrame, handles: Iterable[str]) -> DataFrame:
    """`(customer, tweet_id, created_at, body, by_brand)`: what customers and brand accounts wrote to each other.

    A customer's messages are the `posts` in which they address a brand account. A
    brand account's post in `replies` that answers one is a message to its author.
    Each id counts once for a customer, with its earliest time.
    """
    lowered = [h.lower() for h in handles]
    brand = brand_accounts(replies, lowered)
    asked = (
        posts.where(addresses(lowered))
        .where("created_at IS NOT NULL AND user_id IS NOT NULL")
        .join(brand, "user_id", "left_anti")
        .select(F.col("user_id").alias("customer"), "tweet_id", "created_at", "body", F.lit(False).alias("by_brand"))
    )
    answers = (
        replies.where("reply_id IS NOT NULL AND created_at IS NOT NULL AND NOT is_retweet")
        .join(brand, "user_id", "left_semi")
        .select("reply_id", "tweet_id", "created_at", "body", F.lit(True).alias("by_brand"))
    )
    askers = asked.select("customer", F.col("tweet_id").alias("reply_id")).distinct()
    rows = asked.unionByName(answers.join(askers, "reply_id").drop("reply_id"))
    first = F.min(F.struct("created_at", "body", "by_brand")).alias("m")
    return rows.groupBy("customer", "tweet_id").agg(first).select("customer", "tweet_id", "m.*")


def support_sessions(messages: DataFrame, lexicon: Lexicon, pause_seconds: int = 1800) -> DataFrame:
    """Support conversations: a customer's messages, from either side, without a pause above `pause_seconds`.

    Returns `user_id` (the customer), `start`, `end`, `customer_posts`, `brand_posts`,
    and the word-list sentiment of the customer's own first and last message
    (null if the session has none). Sessions are merged from those of each task, so a
    customer with very many messages is never one task's work.
    """
    # A window's end doesn't belong to it, but a pause of exactly the limit does.
    session = F.session_window("created_at", f"{pause_seconds} seconds 1 microsecond")
    own = F.when(~F.col("by_brand"), F.struct("created_at", "tweet_id", "body"))
    found = messages.groupBy("customer", session.alias("session")).agg(
        F.min("created_at").alias("start"),
        F.max("created_at").alias("end"),
        F.count_if(~F.col("by_brand")).alias("customer_posts"),
        F.count_if("by_brand").alias("brand_posts"),
        F.min(own).alias("first"),
        F.max(own).alias("last"),
    )
    mood = lambda which: F.when(F.col(which).isNotNull(), sentiment_columns(F.col(f"{which}.body"), lexicon)[1])
    return found.select(
        F.col("customer").alias("user_id"), "start", "end", "customer_posts", "brand_posts",
        mood("first").alias("first_sentiment"), mood("last").alias("last_sentiment"),
    )


def response_rate_by_hour(posts: DataFrame, replies: DataFrame, handles: Iterable[str], within_seconds: int = 3600) -> DataFrame:
    """`(hour, posts, answered, response_rate)` per UTC hour of day.

    Counts the `posts` whose text names a brand account with `@`, each id once at
    its earliest creation time, and those that a brand account answered within
    the time. `replies` (user_id, user_screen_name, reply_id, created_at,
    is_retweet) holds every post that may be an answer or tell a brand account's
    name. Posts without a creation time are left out.
    """
    lowered = [h.lower() for h in handles]
    brand = brand_accounts(replies, lowered)
    addressed = (
        posts.where(addresses(lowered))
        .where(F.col("created_at").isNotNull())
        .join(brand, "user_id", "left_anti")
        .groupBy("tweet_id")
        .agg(F.min("created_at").alias("created_at"))
    )
    answers = (
        replies.where("reply_id IS NOT NULL AND NOT is_retweet")
        .join(brand, "user_id", "left_semi")
        .select(F.col("reply_id").alias("tweet_id"), F.col("created_at").alias("answered_at"))
    )
    waited = seconds_between(F.col("answered_at"), F.col("created_at"))
    per_post = (
        addressed.join(answers, "tweet_id", "left")
        .groupBy("tweet_id", "created_at")
        .agg(F.coalesce(F.bool_or(waited.between(0, within_seconds)), F.lit(False)).alias("answered"))
    )
    hour = F.floor(F.pmod(F.unix_seconds("created_at"), F.lit(86400)) / 3600).cast("int")
    return (
        per_post.groupBy(hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("posts"), F.count_if("answered").alias("answered"))
        .withColumn("response_rate", F.col("answered") / F.col("posts"))
    )
