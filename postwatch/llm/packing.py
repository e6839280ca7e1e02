"""Best-fit packing of token pieces into training sequences.

A sequence has three capacities: tokens, documents and attention cost (the
sum of squared lengths). Pieces of one length are interchangeable, so the
packing is planned on the number of pieces of every length, which the token
capacity bounds however large the corpus is. Sequences are filled one pattern
at a time: from the pieces that fit under every capacity, vector best-fit
takes the one with the largest weighted dot product of its size and what is
left, or the one that leaves the smallest weighted norm. A pattern is repeated
as often as the counts allow. Spark then numbers the pieces of every length
and looks up where each number belongs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwatch.llm.common import materialized


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence; None sets no limit of its own."""

    tokens: int
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=np.float64)


def plan_patterns(
    counts: dict[int, int], capacity: Capacity, weights: tuple[float, float, float] = (1.0, 0.0, 0.0), rule: str = "dot"
) -> pd.DataFrame:
    """Places for `counts[length]` pieces of every length.

    One row per run of places: pieces number `first` to `last` (exclusive) of
    `length` fill sequences from `sequence` on, `each` per sequence, the first
    of them at `offset`.
    """
    full = capacity.vector()
    lengths = np.array(sorted(counts), dtype=np.int64)
    left = np.array([counts[n] for n in lengths.tolist()], dtype=np.int64)
    sizes = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1) / full
    if len(lengths) and (sizes > 1).any():
        raise ValueError("a piece is larger than a sequence may be")
    share = np.array(weights, dtype=np.float64)
    numbered = np.zeros_like(left)
    rows, sequence = [], 0
    while left.any():
        pattern: dict[int, int] = {}
        free, unused = np.ones(3), left.copy()
        pick = int(np.flatnonzero(left)[-1])
        while pick >= 0:
            fit = 1
            if pattern and unused[pick] > 1 and rule == "dot":
                # The same length stays the best choice while it fits.
                room = np.floor((free + 1e-12) / np.maximum(sizes[pick], 1e-300)).min()
                fit = int(max(1, min(unused[pick], room)))
            pattern[pick] = pattern.get(pick, 0) + fit
            unused[pick] -= fit
            free = free - fit * sizes[pick]
            open_to = np.flatnonzero((unused > 0) & (sizes <= free + 1e-12).all(axis=1))
            if not len(open_to):
                pick = -1
            elif rule == "dot":
                pick = int(open_to[np.argmax(sizes[open_to] @ (share * free) + 1e-9 * sizes[open_to, 0])])
            else:
                rest = free - sizes[open_to]
                pick = int(open_to[np.argmin((share * rest * rest).sum(axis=1) - 1e-9 * sizes[open_to, 0])])
        times = min(int(left[i]) // k for i, k in pattern.items())
        offset = 0
        for i, k in pattern.items():
            first, n = int(numbered[i]), int(lengths[i])
            rows.append((n, first, first + times * k, k, sequence, offset))
            numbered[i] += times * k
            left[i] -= times * k
            offset += k * n
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "last", "each", "sequence", "offset"], dtype="int64")


def pack(
    pieces: DataFrame,
    capacity: Capacity,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0),
    rule: str = "dot",
    order_by: tuple[str, ...] = ("doc_id", "piece"),
    splits: int = 256,
) -> DataFrame:
    """Give every piece a `sequence_id` and its `offset` in that sequence.

    `pieces` needs `length` (1 to the token capacity) and the columns of
    `order_by`; all its columns are returned. Pieces of one length are numbered
    in `splits` parts, so a length that very many pieces share is no single
    task. Nulls and repeated values in `order_by` are allowed. An empty table
    gives an empty result.
    """
    columns = pieces.columns
    pieces = materialized(pieces.withColumn("_split", F.pmod(F.xxhash64(*order_by), F.lit(splits))), "pieces")
    parts = pieces.groupBy("length", "_split").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = plan_patterns(counts, capacity, weights, rule)
    slots.columns = ["length", *(f"_{c}" for c in slots.columns[1:])]
    schema = ", ".join(f"{c} long" for c in slots.columns)
    # At most one pattern per exhausted length: bounded by the token capacity.
    slots = F.broadcast(pieces.sparkSession.createDataFrame(slots, schema))
    before = Window.partitionBy("length").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("length", "_split", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_split").orderBy(*order_by)
    numbered = (
        pieces.withColumn("_row", F.row_number().over(within) - 1)
        .join(starts, ["length", "_split"])
        .withColumn("_number", F.col("_before") + F.col("_row"))
    )
    nth = F.col("_number") - F.col("_first")
    return (
        numbered.join(slots, "length")
        .where((F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_last")))
        .select(
            *columns,
            (F.col("_sequence") + F.floor(nth / F.col("_each"))).cast("long").alias("sequence_id"),
            (F.col("_offset") + nth % F.col("_each") * F.col("length")).cast("long").alias("offset"),
        )
    )
