"""Sentiment word lists: positive, negative and stop words.

Lists are loaded as distinct `(word, kind)` entries, exactly as written. A word
may carry several kinds. Lists are inputs, never bundled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.functions.text import EDGE_SPACE

KINDS = ("positive", "negative", "stop")


def read_lexicon(lines: DataFrame) -> DataFrame:
    """Distinct `(word, kind)` entries of a `(list_name, word)` table."""
    return (
        lines.where(F.col("list_name").isin(*KINDS) & F.col("word").isNotNull())
        .select(F.col("word"), F.col("list_name").alias("kind"))
        .distinct()
    )


def read_word_files(spark: SparkSession, positive: str, negative: str, stop: str) -> DataFrame:
    """Entries from three one-word-per-line text files, no trimming."""
    parts = [
        spark.read.text(path).select(F.col("value").alias("word"), F.lit(kind).alias("kind"))
        for kind, path in (("positive", positive), ("negative", negative), ("stop", stop))
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


@dataclass(frozen=True)
class Lexicon:
    """The three word sets. A language's vocabulary bounds them, not the posts."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]
    stop: tuple[str, ...]

    @classmethod
    def from_entries(cls, entries: DataFrame) -> "Lexicon":
        rows = entries.select("word", "kind").collect()
        by_kind: dict[str, set[str]] = {k: set() for k in KINDS}
        for r in rows:
            by_kind[r["kind"]].add(r["word"])
        return cls(*(tuple(sorted(by_kind[k])) for k in KINDS))

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Lexicon":
        return cls.from_entries(read_lexicon(lines))


def lexicon_conflicts(entries: DataFrame) -> DataFrame:
    """Entries that can never score, one row per (word, problem).

    both_polarities: listed as positive and as negative.
    stop_word: a polarity word whose lower case is a stop entry, so stop-word
      removal always takes it out first.
    white_space: a polarity word with leading or trailing white space, which
      no token can equal.
    one_character: a polarity word shorter than two characters, which stop
      word removal always drops.
    """
    polar = entries.where(F.col("kind").isin("positive", "negative"))
    stop = entries.where(F.col("kind") == "stop").select(F.col("word").alias("stop_word")).distinct()

    both = (
        polar.groupBy("word")
        .agg(F.countDistinct("kind").alias("kinds"))
        .where(F.col("kinds") == 2)
        .select("word", F.lit("both_polarities").alias("problem"))
    )
    words = polar.select("word").distinct()
    stop_hits = (
        words.join(stop, F.lower(words["word"]) == stop["stop_word"], "left_semi")
        .select("word", F.lit("stop_word").alias("problem"))
    )
    spaced = words.where(F.regexp_replace("word", EDGE_SPACE, "") != F.col("word")).select(
        "word", F.lit("white_space").alias("problem")
    )
    short = words.where(F.length("word") < 2).select("word", F.lit("one_character").alias("problem"))
    return both.unionByName(stop_hits).unionByName(spaced).unionByName(short)
