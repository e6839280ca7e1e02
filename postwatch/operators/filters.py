"""Status filters: language, brand terms, off-topic terms, post/repost split.

All filters are plain predicates over the flattened status row, so Catalyst
merges them into one filter right after the scan and they commute.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwatch.config import WatchConfig
from postwatch.functions.text import (
    normalize_term,
    normalize_term_text,
    space_tokens,
    whole_term_pattern,
)


def language_match(languages: Iterable[str]) -> Column:
    languages = list(languages)
    if not languages:
        return F.lit(False)
    return F.coalesce(F.col("lang").isin(languages), F.lit(False))


def filter_language(statuses: DataFrame, languages: Iterable[str]) -> DataFrame:
    """Keep statuses whose language tag equals one of `languages` exactly."""
    return statuses.where(language_match(languages))


def keyword_match(keywords: Iterable[str]) -> Column:
    pattern = whole_term_pattern(keywords)
    if pattern is None:
        return F.lit(False)
    return F.coalesce(F.lower(F.col("body")).rlike(pattern), F.lit(False))


def track_keywords(statuses: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Keep statuses naming a tracked term as a whole term, ignoring case."""
    return statuses.where(keyword_match(keywords))


def blocked_match(terms: Iterable[str], normalize: bool = False) -> Column:
    """True when some raw space token of `body` is a blocked term.

    With `normalize`, tokens and terms are lower-cased and stripped of
    trailing punctuation before comparing; a token left empty matches nothing.
    """
    terms = list(dict.fromkeys(terms))
    if normalize:
        terms = [t for t in dict.fromkeys(normalize_term_text(t) for t in terms) if t]
    if not terms:
        return F.lit(False)
    tokens = space_tokens(F.col("body"))
    if normalize:
        tokens = F.transform(tokens, normalize_term)
    return F.coalesce(F.arrays_overlap(tokens, F.array(*[F.lit(t) for t in terms])), F.lit(False))


def drop_off_topic(statuses: DataFrame, terms: Iterable[str], normalize: bool = False) -> DataFrame:
    """Drop statuses holding a blocked term as a raw space token.

    Matching is exact by default: `tarte` drops while `Tarte` and `tarte,`
    stay. A null body is kept.
    """
    return statuses.where(~blocked_match(terms, normalize))


def split_reposts(statuses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(posts, reposts): statuses without and with a reposted original."""
    return statuses.where(~F.col("is_retweet")), statuses.where(F.col("is_retweet"))


def branch(statuses: DataFrame) -> DataFrame:
    """Label each status with the branch it feeds: `post` or `repost`."""
    return statuses.withColumn(
        "branch", F.when(F.col("is_retweet"), F.lit("repost")).otherwise(F.lit("post"))
    )


def is_on_topic(config: WatchConfig) -> Column:
    """Valid status in a kept language that names the brand and carries no blocked token.

    The cheap tests come first in the conjunction (language, author, raw
    tokens), so the brand-term pattern and the creation-time parse run on
    the fewest rows.
    """
    return (
        language_match(config.languages)
        & F.col("user_id").isNotNull()
        & ~blocked_match(config.blocked)
        & keyword_match(config.track)
        & F.col("created_at").isNotNull()
    )


def on_topic(statuses: DataFrame, config: WatchConfig) -> DataFrame:
    """The statuses on topic. Posts and reposts both stay, copies included."""
    return statuses.where(is_on_topic(config))


def on_topic_posts(statuses: DataFrame, config: WatchConfig) -> DataFrame:
    return on_topic(statuses, config).where(~F.col("is_retweet"))


def on_topic_reposts(statuses: DataFrame, config: WatchConfig) -> DataFrame:
    return on_topic(statuses, config).where(F.col("is_retweet"))
