"""Text expressions: raw space tokens, French word tokens, character pairs.

Everything here is a built-in column expression (regular expressions and
higher-order array functions), so it stays inside generated code on the JVM.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word tokens of French status text, alternatives tried in order: links,
# mentions and hashtags, the emoticons :( :) :D, elided articles and
# conjunctions (c' d' j' l' m' n' s' t' qu' jusqu' lorsqu' puisqu'), then words
# with inner apostrophes or hyphens.
TOKEN_PATTERN = (
    r"https?://\S+"
    r"|[@#][\p{L}\p{N}_]+"
    r"|:[()D]"
    r"|(?i:jusqu|lorsqu|puisqu|qu|[cdjlmnst])'"
    r"|[\p{L}\p{N}]+(?:['-][\p{L}\p{N}]+)*"
)

# The same tokens with case ignored everywhere, for case-folded scoring: a
# lower-cased body then yields the lower-cased tokens of the original.
TOKEN_PATTERN_FOLDED = "(?i)" + TOKEN_PATTERN

# Trailing Unicode punctuation, stripped when terms are normalized.
TRAILING_PUNCTUATION = r"\p{P}+$"

# Leading or trailing white space of any kind (spaces, tabs, no-break spaces).
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

def _empty() -> Column:
    return F.array().cast("array<string>")


def space_tokens(body: Column) -> Column:
    """Pieces of `body` between single U+0020 spaces; empty pieces stay."""
    return F.split(body, " ", -1)


def normalize_term(token: Column) -> Column:
    """Lower case without trailing punctuation."""
    return F.regexp_replace(F.lower(token), TRAILING_PUNCTUATION, "")


def normalize_term_text(term: str) -> str:
    """The driver-side twin of `normalize_term` for configured terms."""
    term = term.lower()
    while term and unicodedata.category(term[-1]).startswith("P"):
        term = term[:-1]
    return term


def hashtag_tokens(body: Column) -> Column:
    """Raw space tokens starting with `#`, kept as written."""
    return F.filter(space_tokens(body), lambda t: t.startswith("#"))


def word_tokens(body: Column, folded: bool = False) -> Column:
    """Tokens of `body` after mapping the curly apostrophe to `'`.

    Null or empty text gives an empty list.
    """
    pattern = TOKEN_PATTERN_FOLDED if folded else TOKEN_PATTERN
    text = F.regexp_replace(body, "’", "'")
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), 0), _empty())


def in_set(value: Column, words: Iterable[str]) -> Column:
    words = list(dict.fromkeys(words))
    if not words:
        return F.lit(False)
    return value.isin(words)


def drop_stop_words(tokens: Column, stop: Iterable[str]) -> Column:
    """Tokens of two or more characters whose lower case is not a stop word."""
    stop = list(stop)
    return F.filter(tokens, lambda t: (F.length(t) >= 2) & ~in_set(F.lower(t), stop))


def count_in(tokens: Column, words: Iterable[str], fold: bool = False) -> Column:
    """How many tokens equal one of `words`; repeats count."""
    words = list(words)
    if fold:
        return F.size(F.filter(tokens, lambda t: in_set(F.lower(t), [w.lower() for w in words])))
    return F.size(F.filter(tokens, lambda t: in_set(t, words)))


def char_pairs(text: Column) -> Column:
    """Overlapping two-character pieces of `text`, by code point.

    One character gives itself, empty text gives an empty list.
    """
    n = F.length(text)
    pairs = F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.substring(text, i, 2))
    return (
        F.when(n >= 2, pairs)
        .when(n == 1, F.array(text))
        .otherwise(_empty())
    )


def pair_bucket(gram: Column, buckets: int = 1000) -> Column:
    """Bucket of a one- or two-character gram: (31 * c0 + c1) mod `buckets`.

    `c0`, `c1` are code points; a single character goes to `c0 mod buckets`.
    """
    c0 = F.ascii(F.substring(gram, 1, 1)).cast("long")
    c1 = F.ascii(F.substring(gram, 2, 1)).cast("long")
    return (
        F.when(F.length(gram) >= 2, F.pmod(c0 * 31 + c1, F.lit(buckets)))
        .otherwise(F.pmod(c0, F.lit(buckets)))
        .cast("int")
    )


def escape_java_regex(term: str) -> str:
    """Escape a literal for a Java regular expression."""
    return "".join("\\" + c if (c.isascii() and not c.isalnum()) else c for c in term)


def whole_term_pattern(terms: Iterable[str]) -> str | None:
    """A pattern matching any of `terms` (lower case) as a whole term.

    A whole term is not preceded and not followed by a letter, digit or `_`.
    Longer terms are tried first so that one term being a prefix of another
    changes nothing.
    """
    lowered = sorted({t.lower() for t in terms if t}, key=lambda t: (-len(t), t))
    if not lowered:
        return None
    alternation = "|".join(escape_java_regex(t) for t in lowered)
    return rf"(?<![\p{{L}}\p{{N}}_])(?:{alternation})(?![\p{{L}}\p{{N}}_])"
