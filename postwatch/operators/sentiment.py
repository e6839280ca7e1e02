"""Word-list sentiment: tokenize, drop stop words, count list words, label.

score = positive count - negative count; above 0 is POSITIVE, below 0
NEGATIVE, else NEUTRAL. There is no negation handling. Word lists of any size are
inlined as constant sets, so scoring never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwatch.functions.text import count_in, drop_stop_words, word_tokens
from postwatch.sources.lexicon import Lexicon


def label(score: Column) -> Column:
    return (
        F.when(score > 0, F.lit("POSITIVE"))
        .when(score < 0, F.lit("NEGATIVE"))
        .otherwise(F.lit("NEUTRAL"))
    )


def tokenize(df: DataFrame, body: str = "body", out: str = "tokens", folded: bool = False) -> DataFrame:
    """Add French word tokens of `body`, case kept."""
    return df.withColumn(out, word_tokens(F.col(body), folded=folded))


def remove_stop_words(df: DataFrame, lexicon: Lexicon, tokens: str = "tokens") -> DataFrame:
    """Drop one-character tokens and tokens whose lower case is a stop word."""
    return df.withColumn(tokens, drop_stop_words(F.col(tokens), lexicon.stop))


def weights(tokens: Column, lexicon: Lexicon, fold: bool = False) -> tuple[Column, Column]:
    return (
        count_in(tokens, lexicon.positive, fold=fold),
        count_in(tokens, lexicon.negative, fold=fold),
    )


def scored_tokens(body: Column, lexicon: Lexicon, fold: bool = False) -> Column:
    return drop_stop_words(word_tokens(body, folded=fold), lexicon.stop)


def sentiment_columns(body: Column, lexicon: Lexicon, fold: bool = False) -> tuple[Column, Column]:
    """(score, sentiment) expressions for a text column."""
    pos, neg = weights(scored_tokens(body, lexicon, fold), lexicon, fold)
    score = (pos - neg).cast("int")
    return score, label(score)


def lexicon_weights(df: DataFrame, lexicon: Lexicon, body: str = "body") -> DataFrame:
    """Add `pos_weight` and `neg_weight`: surviving tokens found in each list.

    Comparison is exact and case-sensitive, repeats count, and a word in both
    lists adds to both.
    """
    pos, neg = weights(scored_tokens(F.col(body), lexicon), lexicon)
    return df.withColumn("pos_weight", pos.cast("int")).withColumn("neg_weight", neg.cast("int"))


def lexicon_sentiment(df: DataFrame, lexicon: Lexicon, body: str = "body", fold: bool = False) -> DataFrame:
    """Add `score` and `sentiment`; null or empty text is NEUTRAL with 0."""
    score, sentiment = sentiment_columns(F.col(body), lexicon, fold)
    return df.withColumn("score", score).withColumn("sentiment", sentiment)

