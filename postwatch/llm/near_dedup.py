"""Near-duplicate grouping: SuperMinHash, banding, verification, union-find.

Texts with the same shingle set form one class and are handled as one text.
Classes that share a band are candidates. To find all groups without comparing
all pairs of a band, its members are first compared with one of them, the pivot;
what that links is one group already. A link that is still missing has an end
outside the pivot's group, and then both ends must differ from the pivot in some
of the same shingles, in more of them the further they are from it. Only pairs
that share one of their rarest differences are therefore compared, and no link
between groups is lost. All links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwatch.llm.common import materialized, sent_if_small, slices_by_bytes, text_or_empty
from postwatch.llm.components import connected_components
from postwatch.llm.hashing import mix, shingle_sets
from postwatch.llm.minhash import band_keys, superminhash

#: With 16 bands of 4 slots, a pair at similarity 0.85 shares no band in about
#: one of 140,000 cases, and a pair at 0.8 in about one of 5,000.
BANDS, BAND_ROWS = 16, 4

#: Text that is hashed at a time; the arrays for it take some 50 times as much.
BATCH_BYTES = 1 << 19


def sketches(docs: DataFrame, shingle_words: int, bands: int, band_rows: int) -> DataFrame:
    """`(id, n, set_a, set_b, bands)`: size and fingerprint of every shingle set, and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_bytes(batches, "text", BATCH_BYTES):
            sets = shingle_sets(part.column("text").to_pylist(), shingle_words)
            keys = [band_keys(superminhash(s, bands * band_rows), band_rows) if len(s) else None for s in sets]
            prints = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets], dtype=np.uint64)
            prints = prints.reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(prints[:, 0]),
                    pa.array(prints[:, 1]),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["id", "n", "set_a", "set_b", "bands"],
            )

    return docs.mapInArrow(sketch, "id long, n long, set_a long, set_b long, bands array<long>")


def full_sets(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """`(id, shingles)` of the given documents, as packed sorted 64-bit numbers."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_bytes(batches, "text", BATCH_BYTES):
            found = shingle_sets(part.column("text").to_pylist(), shingle_words)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([s.tobytes() for s in found], pa.binary())], ["id", "shingles"]
            )

    return docs.join(sent_if_small(ids), "id", "left_semi").mapInArrow(sets, "id long, shingles binary")


def with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """`(a, b, set_a, set_b)`: pairs with the shingle sets of both ids.

    Sets are much larger than pairs. Only those of the ids in `a` are shuffled, and one for each pair.
    """
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    of_a = side("a").join(sent_if_small(pairs.select("a").distinct()), "a", "left_semi")
    return side("b").join(sent_if_small(pairs), "b").join(of_a, "a").select("a", "b", "set_a", "set_b")


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """`(a, b, shared, total)`: sizes of the intersection and union of both shingle sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, total = [], []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                at = np.minimum(np.searchsorted(y, x), max(len(y) - 1, 0))
                both = int((y[at] == x).sum()) if len(y) else 0
                shared.append(both)
                total.append(len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(shared, pa.int64()), pa.array(total, pa.int64())],
                ["a", "b", "shared", "total"],
            )

    return with_sets(pairs, sets).mapInArrow(compare, "a long, b long, shared long, total long")


def with_pivots(members: DataFrame) -> DataFrame:
    """`(a, b)`: every member `b` of a band with the band's pivot `a`.

    The pivot is the member whose own bands are the fullest. In a group of edited
    copies that is one with few edits, which all others are close to.
    """
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = members.join(sizes, "band")
    weights = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    pivots = shared.join(weights, "id").groupBy("band").agg(F.max(F.struct("weight", "id")).alias("pivot"))
    pairs = shared.join(pivots, "band").select(F.col("pivot.id").alias("a"), F.col("id").alias("b"))
    return pairs.where("a != b").distinct()


def open_members(tested: DataFrame, groups: DataFrame) -> DataFrame:
    """`(a, b, group, outside)` for pivots that have members outside their group, and others to link them with."""
    group_of = lambda name: groups.select(F.col("id").alias(name), F.col("component").alias(f"group_{name}"))
    placed = tested.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
    group = F.coalesce("group_b", "b")
    placed = placed.select("a", "b", group.alias("group"), (group != F.coalesce("group_a", "a")).alias("outside"))
    unsettled = placed.groupBy("a").agg(F.count(F.lit(1)).alias("n"), F.max("outside").alias("any"))
    return placed.join(unsettled.where("n > 1 AND any").select("a"), "a", "left_semi")


def differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """`(a, b, n_a, n_b, differences)`: set sizes, and the shingles that only one of pivot and member has."""

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes([batch], "set_b", BATCH_BYTES):
                sizes, found = [], []
                for x, y in zip(part.column("set_a"), part.column("set_b")):
                    x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                    sizes.append((len(x), len(y)))
                    found.append(np.setxor1d(x, y, assume_unique=True).view(np.int64))
                n_a, n_b = np.array(sizes, dtype=np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays(
                    [part.column("a"), part.column("b"), pa.array(n_a), pa.array(n_b), pa.array(found, pa.list_(pa.int64()))],
                    ["a", "b", "n_a", "n_b", "differences"],
                )

    return with_sets(members.select("a", "b"), sets).mapInArrow(
        differ, "a long, b long, n_a long, n_b long, differences array<long>"
    )


def pairs_by_differences(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of a pivot's members that may be links and aren't in one group yet.

    With D the differences from the pivot, two sets X and Y differ in
    |Dx| + |Dy| - 2 |Dx & Dy| shingles, and are linked if
    (100 + percent) * that <= (100 - percent) * (|X| + |Y|). So they need
    slack(X) + slack(Y) <= 2 * (100 + percent) * |Dx & Dy| common differences,
    where slack(X) = (100 + percent) * |Dx| - (100 - percent) * |X|. The pivot
    has the smallest slack of all, and a set that isn't linked to it has more
    than its opposite. That bounds the common differences from below, and of so
    many, one must be among the rarest differences of both sets.
    """
    each, far, near = 2 * (100 + percent), 100 + percent, 100 - percent
    found = materialized(differences(members, sets), "differences")
    elements = found.select("a", "b", F.explode("differences").alias("element"))
    counts = elements.groupBy("a", "element").agg(F.count(F.lit(1)).alias("n"))
    rarest_first = Window.partitionBy("a", "b").orderBy("n", "element")
    ranked = elements.join(counts, ["a", "element"]).withColumn("before", F.row_number().over(rarest_first) - 1)
    sizes = found.select("a", "b", "n_a", F.size("differences").alias("n_diff"), "n_b").join(members, ["a", "b"])
    sizes = sizes.withColumn("slack", far * F.col("n_diff") - near * F.col("n_b"))
    # The common differences needed with any set outside the pivot's group, and with any set at all.
    need = lambda more: F.greatest(F.ceil((F.col("slack") + more) / each), F.lit(1))
    sizes = sizes.select(
        "a", "b", "group", "outside", "slack", "n_diff",
        need(near * F.col("n_a") + 1).alias("need_outside"),
        need(-near * F.col("n_a")).alias("need_any"),
    )
    rows = ranked.where("n > 1").join(sizes, ["a", "b"]).withColumn("left", F.col("n_diff") - F.col("before"))
    rows = materialized(rows.where("left >= need_outside OR (outside AND left >= need_any)"), "rare-differences")
    x, y = rows.where("outside AND left >= need_any").alias("x"), rows.where("left >= need_outside").alias("y")
    enough = F.col("x.slack") + F.col("y.slack") <= each * F.least("x.left", "y.left")
    return (
        x.join(y, (F.col("x.a") == F.col("y.a")) & (F.col("x.element") == F.col("y.element")))
        .where(enough & (F.col("x.group") != F.col("y.group")))
        .select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b"))
        .distinct()
    )


def find_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Group documents whose word shingles are at least `percent` % alike (Jaccard).

    Returns one row per document: the id, `n_shingles`, `component_id` (the
    smallest id reachable over links, its own included) and `kept` (the id is
    the component's). Words are runs without white space, A-Z lower-cased; a
    text with fewer words than a shingle has one shingle of all its words.
    Null and empty texts have no shingles and are linked with nothing. Rows
    without an id can't be linked and are returned with a null component, kept.
    Ids should be integers; rows that repeat an id count as one document whose
    texts link each other. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    found = materialized(sketches(texts, shingle_words, bands, band_rows), "sketches")
    usable = found.where("n > 0 AND id IS NOT NULL")
    same_set = ["n", "set_a", "set_b"]
    classes = materialized(usable.groupBy(*same_set).agg(F.min("id").alias("first")), "classes")
    # One row per band and class; a class takes the bands of its first document.
    members = materialized(
        usable.join(classes.withColumnRenamed("first", "id"), ["id", *same_set], "left_semi")
        .select(F.explode(F.array_distinct("bands")).alias("band"), "id")
        .distinct(),
        "band-members",
    )
    pairs = materialized(with_pivots(members), "by-pivot")
    compared_ids = materialized(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared-ids")
    sets = materialized(full_sets(texts, compared_ids, shingle_words), "shingles")
    is_link = F.col("shared") * 100 >= F.col("total") * percent
    links = materialized(compared(pairs, sets).where(is_link).select("a", "b"), "links")
    groups = materialized(connected_components(links), "groups")

    unsettled = materialized(open_members(pairs, groups), "unsettled")
    more = compared(materialized(pairs_by_differences(unsettled, sets, percent), "pairs"), sets)
    more = materialized(more.where(is_link).select("a", "b"), "links")
    if not more.isEmpty():
        groups = materialized(connected_components(links.union(more)), "groups")
    classes = classes.join(groups.withColumnRenamed("id", "first"), "first", "left")
    classes = materialized(classes.select(*same_set, F.coalesce("component", "first").alias("component")), "classes")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return found.join(classes, same_set, "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.when(F.col("id").isNotNull(), F.col("id") == component).otherwise(True).alias("kept"),
    )
