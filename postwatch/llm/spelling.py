"""Words of a corpus grouped with their spelling variants.

The index is a permuterm index: every rotation of a word with an end marker
(`word$`, `ord$w`, ...). A rotation without its last letter is a prefix that
all words share that differ from it in that letter only: words with another
letter there, and the word that lacks the letter, whose own rotation is the
whole prefix. So with the rotations sorted, all neighbours at one edit stand
together, and one scan over each prefix finds them. A prefix has at most one
whole word and one word for each letter of the alphabet, however large the
vocabulary is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwatch.llm.common import lower_ascii, materialized, text_or_empty

#: Runs of Latin letters, as far as Latin-1 has them.
LETTERS = r"[A-Za-zÀ-ÿ]+"

#: Marks the end of a word in its rotations; no letter, and sorts before all letters.
END = "$"


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`(id, word)` for every run of letters of every whole text, A-Z lower-cased.

    Repeated words stay; null texts have none.
    """
    found = F.regexp_extract_all(lower_ascii(text_or_empty(text_col)), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(found).alias("word"))


def frequent_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """`(word, n)`: distinct words of at least `min_length` letters and `min_count` uses."""
    long_enough = words.where(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """`(prefix, letter, first, n)`: all rotations of all words, whole and without their last letter.

    `letter` is the one left out, null for a whole rotation. Leaving out any of
    several equal letters in a row gives the same word; `first` marks the first
    of them, so that a pair of words counts once.
    """
    whole = f"named_struct('prefix', concat(substring(word, at + 1), '{END}', substring(word, 1, at)), 'letter', NULL, 'first', false)"
    left_out = (
        f"named_struct('prefix', concat(substring(word, at + 1), '{END}', substring(word, 1, at - 1)), "
        "'letter', substring(word, at, 1), 'first', at = 1 OR substring(word, at, 1) != substring(word, at - 1, 1))"
    )
    at = F.explode(F.expr("sequence(0, length(word))")).alias("at")
    both = F.explode(F.expr(f"IF(at = 0, array({whole}), array({whole}, {left_out}))"))
    return words.select("word", "n", at).select("n", both.alias("r")).select("r.*", "n")


def _neighbours(me: Column, rows: Column) -> Column:
    """The rows of one prefix that are one edit away from `me`: another letter in the same place, or none."""
    replaced = lambda x: me["letter"].isNotNull() & x["letter"].isNotNull() & (x["letter"] != me["letter"])
    shortened = lambda x: x["letter"].isNull() & me["first"]
    lengthened = lambda x: me["letter"].isNull() & x["first"]
    return F.filter(rows, lambda x: replaced(x) | shortened(x) | lengthened(x))


def near_words(words: DataFrame) -> DataFrame:
    """`(word, n_near, near, near_n)` for the words with neighbours at one inserted, deleted or replaced letter.

    `n_near` counts them; `near` is the one with the most uses (ties: the
    smallest in code-point order) and `near_n` its uses. Every prefix hands
    each of its words the best neighbour there and their number, so a frequent
    word gets one row for each of its rotations, not one for each neighbour.
    """
    row = F.struct((-F.col("n")).alias("order"), "letter", "first")
    groups = rotations(words).groupBy("prefix").agg(F.collect_list(row).alias("rows")).where(F.size("rows") > 1)
    # The word that a rotation belongs to: what follows the marker, the letter left out, what stands before the marker.
    prefix, end = F.col("prefix"), F.instr("prefix", END)
    word = lambda x: F.concat(
        F.substring(prefix, end + 1, F.length(prefix)), F.coalesce(x["letter"], F.lit("")), F.substring(prefix, F.lit(1), end - 1)
    )
    ranked = lambda rows: F.transform(rows, lambda x: F.struct(x["order"].alias("order"), word(x).alias("word")))
    found = F.transform(
        "rows",
        lambda me: F.struct(
            word(me).alias("word"),
            F.size(_neighbours(me, F.col("rows"))).alias("n"),
            F.array_min(ranked(_neighbours(me, F.col("rows")))).alias("best"),
        ),
    )
    return (
        groups.select(F.explode(found).alias("x"))
        .where("x.n > 0")
        .groupBy("x.word")
        .agg(F.sum("x.n").alias("n_near"), F.min("x.best").alias("best"))
        .select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.order")).alias("near_n"))
    )


def chain_ends(links: DataFrame) -> DataFrame:
    """`(word, root)`: where the links `(word, form)` lead to in the end.

    Every round doubles the steps that each word has gone. Links must not form
    a circle.
    """
    ends = materialized(links.select("word", F.col("form").alias("root")), "form-ends")
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialized(
            ends.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "form-ends"
        )
        ends = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            return ends


def group_spelling_variants(words: DataFrame, ratio: float = 2) -> DataFrame:
    """The usual form of every word in `(word, n)`, and the group it belongs to.

    A word's form is its most frequent neighbour at one edit, if that is used at
    least `ratio` times as often (more than once). Returns `word`, `form` (or null),
    `root` (the word at the end of the chain of forms, or the word itself), `n`,
    `n_near` (number of neighbours) and `form_n`. Words need to be distinct and
    without the end marker; rows without a word or count are left out; other
    columns are ignored; an empty table gives an empty result.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variant, or chains of forms may not end")
    words = materialized(words.where("word IS NOT NULL AND n IS NOT NULL").select("word", "n"), "words")
    is_form = F.col("near_n") >= ratio * F.col("n")
    forms = words.join(near_words(words), "word", "left").select(
        "word",
        F.when(is_form, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    forms = materialized(forms, "word-forms")
    roots = chain_ends(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
