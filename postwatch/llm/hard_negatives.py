"""Hard negatives: rows of other labels that are nearly as close to an anchor as its positives.

Rows are dealt by their id to blocks of bounded size, and anchors to groups. Every
pair of block and group is one task's work: it builds a cover tree over the block
and searches it for all anchors of the group. The best of all blocks are then
ranked. No step holds more than a block and a group, whatever the number of rows
with one label or one vector.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postwatch.llm.common import materialized
from postwatch.llm.cover_tree import CoverTree, Queries, Ranges

#: Rows of a block and anchors of a group, and anchors searched for at a time.
BLOCK_ROWS, GROUP_ANCHORS, SEARCHED_ANCHORS = 16_384, 16_384, 1_024


def usable_rows(vectors: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """`(id, label, vector)` of the rows that take part, one for each id, with equally long vectors."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.when(finite, F.col(vector_col).cast("array<double>")).alias("vector"),
    ).dropna()
    rows = materialized(rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*"), "vectors")
    length = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    padding = F.array_repeat(F.lit(0.0), F.lit(length) - F.size("vector"))
    return rows.withColumn("vector", F.concat("vector", padding))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])
    return values.reshape(len(column), -1)


def _searched(rows: DataFrame, anchors: DataFrame, k: int, ranges: tuple[float, float] | None) -> DataFrame:
    """`(anchor, positive, positive_score, other, score)`: the best `k` of every block.

    Without `ranges` these are rows of the anchor's label; with (low, high), rows of
    other labels whose scores are that many per cent of each positive's.
    """
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    groups = max(1, math.ceil(anchors.count() / GROUP_ANCHORS))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    schema = pa.schema(
        [("anchor", pa.int64()), ("positive", pa.int64()), ("positive_score", pa.float64()), ("other", pa.int64()), ("score", pa.float64())]
    )
    all_of = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def search(block: pa.Table, group: pa.Table) -> pa.Table:
        found = [schema.empty_table()]
        if block.num_rows and group.num_rows:
            tree = CoverTree(block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"]))
            for first in range(0, group.num_rows, SEARCHED_ANCHORS):
                part = group.slice(first, SEARCHED_ANCHORS)
                queries = Queries(part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"]), ranges is None)
                positives = pc.list_flatten(part["positives"]).combine_chunks()
                scores = positives.field("score").to_numpy()
                low, high = (ranges[0] * scores, ranges[1] * scores) if ranges else (scores - np.inf, scores + np.inf)
                of_anchor = pc.list_parent_indices(part["positives"].combine_chunks()).to_numpy()
                at, ids, values = tree.search(queries, Ranges(of_anchor, low, high), k)
                columns = [queries.ids[of_anchor[at]], positives.field("id").to_numpy()[at], scores[at], ids, values]
                found.append(pa.table(columns, schema=schema))
        return pa.concat_tables(found)

    left = rows.select("*", dealt(blocks).alias("block"), all_of(groups).alias("group")).groupBy("block", "group")
    right = anchors.select("*", dealt(groups).alias("group"), all_of(blocks).alias("block")).groupBy("block", "group")
    return left.cogroup(right).applyInArrow(search, from_arrow_schema(schema))


def _ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    best_first = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "other")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: float = 30,
    high: float = 90,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """The hardest negatives for every anchor and positive.

    A row's score is its inner product with the anchor. The positives of an anchor
    are the `positives` best other rows of its label. The negatives of a
    positive are the `negatives` best rows of other labels that score `low` to `high`
    per cent of what it does; ties go to the smaller id. Returns `anchor_id`,
    `positive_id`, `rank` (from 1), `negative_id`, `positive_score` and
    `negative_score`. `is_anchor` is a condition on the id column.

    Rows without an id, label or vector, or with a component that is null or not
    finite, take no part. Of rows that repeat an id, the one with the smallest label,
    then vector, counts. Shorter vectors are filled up with zeros. Other columns
    are ignored; an empty table gives an empty result. Vectors of whole numbers give
    exact scores up to 2 ** 53.
    """
    rows = usable_rows(vectors, id_col, label_col, vector_col)
    anchors = rows.withColumnRenamed("id", id_col).where(is_anchor).withColumnRenamed(id_col, "id")
    anyone = F.expr("array(named_struct('score', 0D, 'id', 0L))").alias("positives")
    anchors = materialized(anchors.select("*", anyone), "anchors")
    close = _ranked(_searched(rows, anchors, positives, None), positives, "anchor")
    of_anchor = close.groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(F.struct("score", F.col("other").alias("id"))).alias("positives")
    )
    anchors = materialized(anchors.drop("positives").join(of_anchor, "id"), "anchors")
    found = _ranked(_searched(rows, anchors, negatives, (low, high)), negatives, "anchor", "positive")
    return found.select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("other").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
