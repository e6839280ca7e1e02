"""Allow or block URLs: listed rules first, a word model for the rest.

Names in hosts run words together (`cheappills`). The most probable split into
words, by how often the sites' own texts use them, undoes that. Words of host
and path then go to a multinomial naive Bayes model, which learns from the URLs
that the rules decide. So rules for some sites carry over to similar ones.

Nothing grows into one task or the driver: hosts are split once each, words are
looked up by joins, and a URL's score is the sum of its host's and its path's.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwatch.llm.common import lower_ascii, materialized, text_or_empty

LETTERS = r"\p{L}+"

#: Longest word that a name is split into.
LONGEST_WORD = 20

#: The path has its numbers replaced by this one, so that pages of a site share it.
ANY_NUMBER = "0"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with its subdomains, where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without `://`."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def matching_rule(rules: list[UrlRule]) -> Column:
    """The longest rule that fits `host` and `path`, as a struct of its text and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        on_host = (F.col("host") == rule.host) | F.endswith(F.col("host"), F.lit(f".{rule.host}"))
        answer = F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(on_host & F.startswith(F.col("path"), F.lit(rule.path)), answer).otherwise(found)
    return found


def page_word_counts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """`(word, n)`: how often each word stands between the tags of the pages, lower-cased."""
    text = F.regexp_replace(text_or_empty(html_col), "<[^<>]*>", " ")
    words = F.regexp_extract_all(F.lower(text), F.lit(LETTERS), F.lit(0))
    return pages.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def best_split(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words that make up `name` (Viterbi over its positions).

    A word has the probability of its share of `total`. Unknown ones have less
    the longer they are, so that a name nobody uses stays whole rather than
    fall apart into letters.
    """
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = counts.get(name[start:end])
            cost = math.log(total / n) if n else math.log(total) + (end - start) * math.log(10)
            options.append((best[start][0] + cost, start))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def split_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """`(name, words)` for distinct names, split by the unigram counts `(word, n)`.

    Every name looks up only its own substrings, of which there are at most
    `LONGEST_WORD` for each letter. The number of words can be any.
    """
    total = max(word_counts.agg(F.sum("n")).first()[0] or 0, 1)
    lengths = F.explode(F.expr(f"sequence(1, least({LONGEST_WORD}, length(name)))")).alias("length")
    pieces = names.select("name", lengths).select(
        "name", F.explode(F.expr("transform(sequence(1, length(name) - length + 1), i -> substring(name, i, length))")).alias("word")
    )
    known = pieces.distinct().join(word_counts, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            words = [best_split(r["name"], {x["word"]: x["n"] for x in r["known"] or ()}, total) for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    return names.join(known, "name", "left").mapInArrow(split, "name string, words array<string>")


def host_words(hosts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """`(host, word)` for the words of every distinct host, in any order."""
    names = hosts.select("host", F.explode(F.regexp_extract_all("host", F.lit(LETTERS), F.lit(0))).alias("name"))
    words = split_names(names.select("name").distinct(), word_counts)
    return names.join(words, "name").select("host", F.explode("words").alias("word"))


def log_odds(words: DataFrame, smoothing: float) -> DataFrame:
    """`(word, weight)`: log of how much more likely a blocked URL is to have the word, from `(word, blocked, n)`."""
    counts = words.groupBy("word").agg(
        F.sum(F.when(F.col("blocked"), F.col("n")).otherwise(0)).alias("block"),
        F.sum(F.when(F.col("blocked"), 0).otherwise(F.col("n"))).alias("allow"),
    )
    block, allow, size = counts.agg(F.sum("block"), F.sum("allow"), F.count(F.lit(1))).first()
    rate = lambda n, all_: F.log((F.col(n) + smoothing) / ((all_ or 0) + smoothing * max(size, 1)))
    return counts.select("word", (rate("block", block) - rate("allow", allow)).alias("weight"))


def judge_urls(
    pages: DataFrame,
    rules: list[UrlRule],
    word_counts: DataFrame,
    smoothing: float = 1.0,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """The verdict on every URL: the longest fitting rule's, else the model's.

    Returns the id, `host`, `path`, `rule` (host and path of the rule, null
    without one), `verdict` (`allow` or `block`) and `score`, the model's log odds
    for `block`; it blocks above 0. `word_counts` (word, n) tells how common words are.
    A URL that is null or has no `://` has an empty host and path and is judged by
    the model's prior alone. Words that the rules' URLs don't have count nothing;
    if the rules decide no URL, the model allows all. Ids may be null or repeat;
    other columns are ignored; an empty table gives an empty result.
    """
    host, path = url_parts(url_col)
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    judged = parts.withColumn("found", matching_rule(rules)).withColumn(
        "shape", F.regexp_replace(lower_ascii(F.col("path")), "[0-9]+", ANY_NUMBER)
    )
    # Counted once for each host and shape of path, so a site with very many pages is few rows.
    seen = materialized(
        judged.groupBy("host", "shape", F.col("found.verdict").alias("verdict")).agg(F.count(F.lit(1)).alias("n")), "url-shapes"
    )
    in_host = materialized(host_words(seen.select("host").distinct(), word_counts), "host-words")
    in_shape = seen.select("shape").distinct().select(
        "shape", F.explode(F.regexp_extract_all("shape", F.lit(r"[^/.\-_]+"), F.lit(0))).alias("word")
    )
    taught = seen.where("verdict IS NOT NULL").withColumn("blocked", F.col("verdict") == "block")
    uses = lambda words, key: (
        taught.groupBy(key, "blocked").agg(F.sum("n").alias("n")).join(words, key).select("word", "blocked", "n")
    )
    weights = materialized(log_odds(uses(in_host, "host").union(uses(in_shape, "shape")), smoothing), "url-words")
    urls = {r["blocked"]: r["n"] for r in taught.groupBy("blocked").agg(F.sum("n").alias("n")).collect()}
    prior = math.log((urls.get(True, 0) + smoothing) / (urls.get(False, 0) + smoothing)) if urls else 0.0
    scores = lambda words, key: materialized(words.join(weights, "word").groupBy(key).agg(F.sum("weight").alias(f"{key}_score")), f"{key}-scores")
    score = F.lit(prior) + F.coalesce("host_score", F.lit(0.0)) + F.coalesce("shape_score", F.lit(0.0))
    return (
        judged.join(scores(in_host, "host"), "host", "left")
        .join(scores(in_shape, "shape"), "shape", "left")
        .select(
            F.col("id").alias(id_col),
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", F.when(score > 0, "block").otherwise("allow")).alias("verdict"),
            score.alias("score"),
        )
    )
