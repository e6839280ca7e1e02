"""Reports on the words of posts and labelled texts.

A text's words are its tokens without stop words, each counted once per text.
Counts are made per task before they are shuffled, so a very common word sends
one row per task and group, not one per text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwatch.functions.text import in_set
from postwatch.functions.timefmt import floor_seconds
from postwatch.operators.sentiment import scored_tokens
from postwatch.sources.lexicon import Lexicon

HOUR = 3600


def surging_words(posts: DataFrame, lexicon: Lexicon, base_hours: int = 24, times: int = 3, min_posts: int = 10) -> DataFrame:
    """Words whose share of an hour's posts is at least `times` that of the hours before.

    `(hour, word, posts, total, base_posts, base_total)`: posts with the word and
    all posts, in the hour and in the `base_hours` before it. Words are
    lower-cased. A word needs `min_posts` posts in the hour, and the hours before
    need at least one post. Posts without a creation time are left out.
    """
    timed = posts.where("created_at IS NOT NULL").select(
        floor_seconds(F.col("created_at"), HOUR).alias("hour"),
        F.array_distinct(F.transform(scored_tokens(F.col("body"), lexicon), F.lower)).alias("words"),
    )
    totals = timed.groupBy("hour").agg(F.count(F.lit(1)).alias("total"))
    later = F.explode(F.sequence(F.lit(1), F.lit(base_hours)))
    base = (
        totals.select("hour", "total", later.alias("ahead"))
        .select(F.timestamp_seconds(F.unix_seconds("hour") + F.col("ahead") * HOUR).alias("hour"), "total")
        .groupBy("hour")
        .agg(F.sum("total").alias("base_total"))
    )
    before = Window.partitionBy("word").orderBy(F.unix_seconds("hour")).rangeBetween(-base_hours * HOUR, -1)
    counted = (
        timed.select("hour", F.explode("words").alias("word"))
        .groupBy("hour", "word")
        .agg(F.count(F.lit(1)).alias("posts"))
        .withColumn("base_posts", F.coalesce(F.sum("posts").over(before), F.lit(0)))
    )
    return (
        counted.where(F.col("posts") >= min_posts)
        .join(totals.join(base, "hour"), "hour")
        .where(F.col("posts") * F.col("base_total") >= times * F.col("base_posts") * F.col("total"))
        .select("hour", "word", "posts", "total", "base_posts", "base_total")
    )


def suggest_lexicon_words(labelled: DataFrame, lexicon: Lexicon, times: int = 2, min_texts: int = 10) -> DataFrame:
    """Words that mark positive or negative texts but are in neither word list.

    `(word, kind, pos_texts, neg_texts)` for words of at least `min_texts` texts
    that are at least `times` as frequent among the texts of one label. Words
    compare with their case, as the lists do. Without texts of both labels there
    are no rows.
    """
    positive = F.coalesce(F.col("label") == 1, F.lit(False))
    n_pos, n_neg = labelled.agg(F.count_if(positive), F.count_if(~positive)).first()
    counted = (
        labelled.select(positive.alias("positive"), F.explode(F.array_distinct(scored_tokens(F.col("text"), lexicon))).alias("word"))
        .groupBy("word")
        .agg(F.count_if("positive").alias("pos_texts"), F.count_if(~F.col("positive")).alias("neg_texts"))
    )
    in_positive, in_negative = F.col("pos_texts") * n_neg, F.col("neg_texts") * n_pos
    kind = F.when(in_positive >= times * in_negative, "positive").when(in_negative >= times * in_positive, "negative")
    return (
        counted.where(F.lit(n_pos > 0 and n_neg > 0) & (F.col("pos_texts") + F.col("neg_texts") >= min_texts))
        .where(~in_set(F.col("word"), [*lexicon.positive, *lexicon.negative]))
        .select("word", kind.alias("kind"), "pos_texts", "neg_texts")
        .where("kind IS NOT NULL")
    )
