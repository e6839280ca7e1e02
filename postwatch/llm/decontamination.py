"""Benchmark items in a corpus, also with other numbers, names or units.

Words are reduced to templates: numbers, names and units become typed
placeholders. Windows of template words are joined by hash with those of the
benchmark. Matches are then judged for each place in a document where an item
may stand. There the values behind placeholders must correspond: if an item says
7 twice, the document must repeat its number too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwatch.llm.common import materialized, slices_by_bytes, text_or_empty
from postwatch.llm.hashing import LOWER, joined_bytes, parts_at_white_space, sequence_hashes, span_hashes, word_spans

#: Words that are units when they follow a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons "
    "ml l liter liters litre litres s sec second seconds min minute minutes h hour hours day days week weeks month "
    "months year years percent degree degrees dollar dollars euro euros cent cents"
)

NUMBER, NAME, UNIT = (np.uint64(x) for x in (11, 12, 13))
LETTER_OR_DIGIT = np.zeros(256, dtype=bool)
LETTER_OR_DIGIT[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
SENTENCE_END = np.isin(np.arange(256), list(b".!?:"))

#: Bits of the sieve that documents' windows pass before they are joined. Its
#: size is fixed; it only saves work, the join decides.
SIEVE_BITS = 1 << 22

#: Text handled at a time; longer texts come in parts.
BATCH_BYTES = 1 << 20

#: What the first word of a text follows: the end of a sentence, and no number.
TEXT_START = (True, False)


def folded_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the accented Latin-1 capitals lower-cased."""
    folded = LOWER[data]
    accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    folded[1:][accented] += 0x20
    return folded


def template_words(
    texts: list[str], before: tuple[bool, bool] = TEXT_START
) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[bool, bool]]:
    """For all words with a letter or digit: template fingerprint, and fingerprint
    of the value behind a placeholder (0 for other words); each text's first word;
    and what a next part of the last text follows. `before` is that for the first text."""
    data, offsets = joined_bytes(texts)
    kept = LETTER_OR_DIGIT[data]
    starts, ends = word_spans(data)
    place = np.concatenate([[0], np.cumsum(kept, dtype=np.int32)])
    real = place[ends] > place[starts]
    starts, ends = starts[real], ends[real]
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), first, before
    value = span_hashes(folded_case(data), starts, ends, kept)

    positions = np.append(np.flatnonzero(kept), 0)
    lead, second = data[positions[place[starts]]], data[positions[np.minimum(place[starts] + 1, place[-1])]]
    number, stops = (lead >= 0x30) & (lead <= 0x39), SENTENCE_END[data[ends - 1]]
    after_stop, after_number = (np.concatenate([[False], x[:-1]]) for x in (stops, number))
    opening = first[:-1][first[:-1] < len(starts)]
    after_stop[opening], after_number[opening] = TEXT_START
    after_stop[0], after_number[0] = before
    capital = (lead >= 0x41) & (lead <= 0x5A) & (second >= 0x61) & (place[ends] - place[starts] > 1)
    name = capital & ~after_stop
    unit = after_number & np.isin(value, _unit_values())
    template = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, value)))
    slots = np.where(number | name | unit, value, np.uint64(0))
    return template, slots, first, (bool(stops[-1]), bool(number[-1]))


def _unit_values() -> np.ndarray:
    data = np.frombuffer(UNITS.encode(), dtype=np.uint8)
    return span_hashes(data, *word_spans(data), LETTER_OR_DIGIT[data])


def template_windows(rows: DataFrame, size: int, sieve: np.ndarray | None = None) -> DataFrame:
    """`(id, place, key, slots)` for the windows of `(id, text)` that pass the sieve.

    Windows need more words than placeholders. `slots` has the value behind each placeholder.
    """
    id_type = rows.schema["id"].dataType.simpleString()
    shared = None if sieve is None else rows.sparkSession.sparkContext.broadcast(sieve)

    def windows(words: np.ndarray, values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where usable windows begin, and their keys."""
        keys = sequence_hashes(words, size)
        if not len(keys):
            return np.zeros(0, np.int64), keys
        literal = np.concatenate([[0], np.cumsum(values == 0)])
        good = (literal[size:] - literal[:-size] > size // 2) & (text[size - 1 :] == text[: len(keys)])
        if shared is not None:
            at = keys % np.uint64(SIEVE_BITS)
            good &= (shared.value[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1
        return np.flatnonzero(good), keys[good]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_bytes(batches, "text", BATCH_BYTES):
            texts = part.column("text").to_pylist()
            chunks = [texts]
            if len(texts) == 1:
                chunks = ([p.decode()] for p in parts_at_white_space(texts[0].encode(), BATCH_BYTES, whole_words=True))
            before, done = TEXT_START, 0
            last_words = last_values = np.zeros(0, np.uint64)
            for chunk in chunks:
                words, values, first, before = template_words(chunk, before)
                text = np.repeat(np.arange(len(chunk)), np.diff(first))
                # A window may begin in the part before; only a text on its own has one.
                words, values = np.concatenate([last_words, words]), np.concatenate([last_values, values])
                text = np.concatenate([np.zeros(len(last_words), np.int64), text])
                good, keys = windows(words, values, text)
                slots = values[good[:, None] + np.arange(size)].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array(text[good])),
                        pa.array(good - first[text[good]] + done),
                        pa.array(keys.view(np.int64)),
                        pa.array(list(slots), pa.list_(pa.int64())),
                    ],
                    ["id", "place", "key", "slots"],
                )
                kept = min(size - 1, len(words))
                done += len(words) - kept
                last_words, last_values = words[len(words) - kept :], values[len(words) - kept :]

    return rows.mapInArrow(find, f"id {id_type}, place long, key long, slots array<long>")


def sieve_of(windows: DataFrame) -> np.ndarray:
    """A bit for every window's hash, as 65,536 numbers of 64 bits whatever the number of windows."""
    at = F.pmod(F.conv(F.hex("key"), 16, 10).cast("decimal(20,0)"), F.lit(SIEVE_BITS)).cast("int")
    words = (
        windows.select(at.alias("at"))
        .groupBy(F.expr("at div 64").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("bits"))
        .collect()
    )
    sieve = np.zeros(SIEVE_BITS // 64, dtype=np.int64)
    for row in words:
        sieve[row["word"]] = row["bits"]
    return sieve.view(np.uint64)


def with_rarity(windows: DataFrame, window_words: int) -> DataFrame:
    """The windows of benchmark items, with the item's `usable` windows and the words that they span.

    `rarity` numbers an item's windows from the one that the fewest items have.
    """
    owners = windows.groupBy("key").agg(F.count(F.lit(1)).alias("owners"))
    spans = windows.groupBy("id").agg(
        F.count(F.lit(1)).alias("usable"), (F.max("place") - F.min("place") + window_words).alias("item_words")
    )
    rarest_first = Window.partitionBy("item").orderBy("owners", "item_place")
    return windows.join(materialized(owners, "window-owners"), "key").join(spans, "id").select(
        F.col("id").alias("item"), F.col("place").alias("item_place"), "item_words", "usable", "key", "owners",
        F.col("slots").alias("item_slots"),
    ).withColumn("rarity", F.row_number().over(rarest_first)).drop("owners")


def by_occurrence(matches: DataFrame) -> DataFrame:
    """Every match once for each occurrence of its item that it may belong to, as `occurrence`.

    All matches of an unbroken copy have the same shift: place in the document
    minus place in the item. Insertions and swapped parts move it. So matches
    are grouped by equal shifts, then by shifts up to half an item apart, which
    keeps copies that follow each other separate, then by shifts up to two items
    apart. Ranges of shifts overlap by half, so that none cuts an occurrence.
    """
    shift, length = F.col("place") - F.col("item_place"), F.col("item_words")
    groups = [F.struct(F.lit(0).alias("slack"), shift.alias("at"))]
    for slack, half in ((1, length / 2), (4, length * 2)):
        at = F.floor(shift / half)
        groups += [F.struct(F.lit(slack).alias("slack"), x.alias("at")) for x in (at - 1, at)]
    return matches.withColumn("occurrence", F.explode(F.array(*groups)))


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 5,
    coverage: float = 0.8,
    long_match: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """Documents that contain benchmark items: one row per document that does.

    Returns the id, `items` (their ids as text), `coverage` (the largest share
    of an item's windows found in one place) and `changed` (values behind
    placeholders differ from the item's in some copy). A document contains an
    item if one place in it has at least `coverage` of the item's windows, or
    `long_match` of them, and if at least four fifths of the placeholder values
    there correspond one to one. Other copies beside it don't matter. Items with fewer
    than `window_words` words, or without a window that has more words than
    placeholders, can't be told from chance and are never reported. Null texts
    and rows without an id are never reported. Other columns are ignored.
    """
    items = benchmark.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).cast("string").alias("id"), text_or_empty("text").alias("text")
    )
    wanted = materialized(template_windows(items.distinct(), window_words), "benchmark-windows")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    found = materialized(template_windows(texts, window_words, sieve_of(wanted)), "document-windows")
    items = materialized(with_rarity(wanted, window_words), "benchmark-items")

    # An item is contained if enough of its windows are. So one of its rarest must be:
    # as many as may be missing, and one more. Only those make candidates, and a
    # stock phrase that very many items share makes none.
    enough = F.least(F.ceil(F.col("usable") * coverage - 1e-9), F.lit(long_match))
    telling = items.where(F.col("rarity") <= F.col("usable") - enough + 1).select("key", "item").distinct()
    candidates = materialized(found.select("id", "key").distinct().join(telling, "key").select("id", "item").distinct(), "candidates")
    matches = materialized(found.join(candidates, "id").join(items, ["item", "key"]), "benchmark-matches")

    def covered(rows: DataFrame, *keys: str) -> DataFrame:
        counts = rows.groupBy(*keys).agg(F.countDistinct("item_place").alias("n"), F.first("usable").alias("usable"))
        counts = counts.withColumn("coverage", F.col("n") / F.col("usable"))
        return counts.where((F.col("coverage") >= coverage) | (F.col("n") >= long_match)).select(*keys, "coverage")

    # Few documents have enough of an item anywhere; only their matches are grouped by place.
    pair = ["id", "item"]
    likely = by_occurrence(matches.join(covered(matches, *pair).select(*pair), pair, "left_semi"))
    place = [*pair, "occurrence"]
    slot = F.explode(F.arrays_zip(F.col("item_slots").alias("theirs"), F.col("slots").alias("ours")))
    values = (
        likely.select(*place, slot.alias("slot"))
        .where("slot.theirs != 0")
        .groupBy(*place, "slot.theirs", "slot.ours")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*place, "theirs")
        .agg(F.max("n").alias("agreed"), F.sum("n").alias("all"), F.max(F.col("theirs") != F.col("ours")).alias("changed"))
        .groupBy(*place)
        .agg((F.sum("agreed") / F.sum("all")).alias("agreed"), F.max("changed").alias("changed"))
    )
    leaks = covered(likely, *place).join(values, place, "left").where(F.coalesce("agreed", F.lit(1.0)) >= 0.8)
    return leaks.groupBy(F.col("id").alias(id_col)).agg(
        F.sort_array(F.collect_set("item")).alias("items"),
        F.max("coverage").alias("coverage"),
        F.max(F.coalesce("changed", F.lit(False))).alias("changed"),
    )
