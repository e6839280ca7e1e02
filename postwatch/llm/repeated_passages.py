"""Removal of passages that an earlier document already has.

Windows of `threshold` bytes are grouped by equal fingerprints, called digits
here, in two steps: by a digit for a part of the window first, and only groups
that still hold windows of several documents are split further, by a second
digit that covers the whole window. Windows are never ordered by their bytes,
and equal fingerprints are taken for equal windows without comparing the bytes.

The first digit is a 16-byte string inside the window (its minimizer, chosen
by content, so equal windows choose the same one). Copies of whole texts are
set aside before, so that they don't keep their original in play. Neighbouring windows mostly
share it, which leaves about one digit for 18 windows. Both digits are 64-bit
fingerprints. They travel in packed form: documents are kept in blocks of a few
megabytes, each block sends every distinct digit once, and gets one flag per
digit back. So a passage that very many documents share costs one entry per
block.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.llm.common import materialized, slices_by_bytes, text_or_empty
from postwatch.llm.hashing import mix, running_sums, window_hashes
from postwatch.session import new_work_dir

#: Bytes of the first digit.
GRAM = 16

#: Bytes of text in a block, and of one text that are fingerprinted at a time.
BLOCK_BYTES, CHUNK_BYTES = 4 << 20, 1 << 18

#: Digits that one task groups at a time, about.
DIGITS_PER_GROUP = 1_000_000

TEXT, FIRST, WHOLE = 0, 1, 2

DIGITS = "bucket int, pass int, block long, digits binary, owners binary"
FLAGS = "block long, pass int, bucket int, flags binary"


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def first_digits(text: bytes, threshold: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, int]]:
    """For each chunk: its offset, running sums, where the first digit changes, the digits, and the number of windows."""
    data = np.frombuffer(text, dtype=np.uint8)
    for at in range(0, len(data) - threshold + 1, CHUNK_BYTES):
        sums = running_sums(data[at : at + CHUNK_BYTES + threshold - 1])
        lowest = sliding_minimum(window_hashes(sums, GRAM), threshold - GRAM + 1)
        changes = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
        yield at, sums, changes, lowest[changes], len(lowest)


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def joined(parts: list[np.ndarray], dtype=np.uint64) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def planes(values: np.ndarray) -> bytes:
    """Packed 64-bit numbers, equal bytes next to each other so that they compress."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


@dataclass
class Block:
    """Documents of one block in the order of their ids, and what is known of their digits."""

    ids: np.ndarray
    texts: list[bytes]
    threshold: int

    @classmethod
    def of(cls, table: pa.Table, threshold: int) -> Block:
        rows = sorted(zip(table.column("id").to_pylist(), table.column("data").to_pylist()))
        return cls(np.array([i for i, _ in rows], dtype=np.int64), [t for _, t in rows], threshold)

    def text_digits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint of every whole text; the distinct ones, and their first documents."""
        own = np.array([int.from_bytes(hashlib.blake2b(t, digest_size=8).digest(), "little") for t in self.texts], np.uint64)
        keys, first = np.unique(own, return_index=True)
        return own, keys, self.ids[first]

    def gram_digits(self, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct first digits of all but copies, and those that several documents of this block have."""
        texts = [t for t, copy in zip(self.texts, copies) if not copy]
        each = [distinct(joined([d for _, _, _, d, _ in first_digits(t, self.threshold)])) for t in texts]
        all_digits = np.sort(joined(each))
        again = np.concatenate([[False], all_digits[1:] == all_digits[:-1]]) if len(all_digits) else np.zeros(0, bool)
        return all_digits[~again], distinct(all_digits[again])

    def copies(self, flags: dict[int, np.ndarray]) -> np.ndarray:
        """Which documents repeat the whole text of a document with a smaller id."""
        own, keys, first = self.text_digits()
        at = np.searchsorted(keys, own)
        return flags[TEXT][at] | (self.ids > first[at])

    def windows(self, flags: dict[int, np.ndarray], copies: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Starts and fingerprints of the windows whose first digit another document has too."""
        keys, shared = self.gram_digits(copies)
        shared = distinct(np.concatenate([shared, keys[flags[FIRST]]]))
        found = []
        for text, copy in zip(self.texts, copies):
            starts, digits = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for at, sums, changes, first, n in [] if copy else first_digits(text, self.threshold):
                alive = member(first, shared)
                if alive.any():
                    here = np.flatnonzero(np.repeat(alive, np.diff(changes, append=n)))
                    starts.append(here + at)
                    digits.append(mix(window_hashes(sums, self.threshold, here)))
            found.append((np.concatenate(starts), np.concatenate(digits)))
        return found

    def window_digits(self, windows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The distinct window fingerprints and the first documents that have them."""
        digits = joined([d for _, d in windows])
        owners = np.repeat(self.ids, [len(d) for _, d in windows])
        keys, first = np.unique(digits, return_index=True)
        return keys, owners[first]


def digit_rows(block: int, step: int, keys: np.ndarray, owners: np.ndarray | None, buckets: int) -> Iterator[dict]:
    """Deal sorted digits to buckets by their highest bits."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(keys) else []
    for a, b in zip(edges[:-1], edges[1:]):
        yield {
            "bucket": int(bucket[a]),
            "pass": step,
            "block": block,
            "digits": planes(keys[a:b]),
            "owners": planes(owners[a:b]) if owners is not None else None,
        }


def flags_of(table: pa.Table) -> dict[int, np.ndarray]:
    """The flags of one block by pass, in the order of its distinct digits."""
    parts: dict[int, list] = {TEXT: [], FIRST: [], WHOLE: []}
    for step, _, flags in sorted(zip(*(table.column(c).to_pylist() for c in ("pass", "bucket", "flags")))):
        parts[step].append(np.frombuffer(flags, dtype=bool))
    return {step: joined(found, bool) for step, found in parts.items()}


def flag_digits(table: pa.Table) -> pa.Table:
    """Group one bucket's digits; flag those that another block has with a smaller owner.

    Digits without owners are flagged if any other block has them.
    """
    rows = [from_planes(d) for d in table.column("digits").to_pylist()]
    ends = np.cumsum([len(r) for r in rows])
    digits = np.concatenate(rows)
    order = np.argsort(digits, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(digits[order]) != 0]))
    sizes = np.diff(starts, append=len(digits))
    flags = np.zeros(len(digits), dtype=bool)
    if table.column("owners").null_count:
        flags[order] = np.repeat(sizes > 1, sizes)
    else:
        owners = np.concatenate([from_planes(o) for o in table.column("owners").to_pylist()]).view(np.int64)[order]
        flags[order] = owners > np.repeat(np.minimum.reduceat(owners, starts), sizes)
    return pa.table(
        [
            table.column("block"),
            table.column("pass"),
            table.column("bucket"),
            pa.array([f.tobytes() for f in np.split(flags, ends[:-1])], pa.binary()),
        ],
        names=["block", "pass", "bucket", "flags"],
    )


def in_blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """`(block, id, data)`, written once as a table bucketed by block, so that
    texts aren't shuffled when flags are joined to them."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, filled = TaskContext.get().partitionId() << 32, 0
        for part in slices_by_bytes(batches, "data", BLOCK_BYTES // 8):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(part.num_rows, block)), *part.columns], ["block", "id", "data"]
            )
            filled += part.column("data").nbytes
            if filled > BLOCK_BYTES:
                block, filled = block + 1, 0

    name = f"text_blocks_{uuid.uuid4().hex}"
    blocks = docs.mapInArrow(assign, "block long, id long, data binary")
    writer = blocks.write.bucketBy(buckets, "block").sortBy("block").option("compression", "zstd")
    writer.option("path", new_work_dir(docs.sparkSession, "text-blocks")).saveAsTable(name)
    return docs.sparkSession.table(name)


def remove_repeated_passages(
    docs: DataFrame, threshold: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut out every byte covered by `threshold` bytes that also start in a document with a smaller id.

    Returns one row per document: the id, `n_bytes` (UTF-8), `removed` (the
    maximal removed runs as start and end, in bytes) and `kept` (the remaining
    bytes, concatenated; a cut may fall inside a character). Occurrences are
    judged on the input, not on what is left, and never cross documents.
    `threshold` must exceed 16. Null counts as empty; rows without an id can't
    be compared by id and are returned whole. Rows that repeat an id don't
    count as earlier than each other. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).cast("binary").alias("data"))
    blocks = in_blocks(texts.where("id IS NOT NULL"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    total = blocks.agg(F.sum(F.length("data"))).first()[0] or 0
    # Texts rarely have under 256 bytes; there is about one first digit for 18 bytes, and at most one window per byte.
    buckets = {TEXT: total // (256 * DIGITS_PER_GROUP) + 1, FIRST: total // (18 * DIGITS_PER_GROUP) + 1, WHOLE: total // (4 * DIGITS_PER_GROUP) + 1}

    def sent(key: tuple, step: int, keys: np.ndarray, owners: np.ndarray | None) -> pa.Table:
        return pa.Table.from_pylist([*digit_rows(key[0].as_py(), step, keys, owners, buckets[step])], schema=digits_schema())

    def send_texts(key: tuple, table: pa.Table) -> pa.Table:
        return sent(key, TEXT, *Block.of(table, threshold).text_digits()[1:])

    def send_first(key: tuple, table: pa.Table, flags: pa.Table) -> pa.Table:
        block = Block.of(table, threshold)
        return sent(key, FIRST, block.gram_digits(block.copies(flags_of(flags)))[0], None)

    def send_whole(key: tuple, table: pa.Table, flags: pa.Table) -> pa.Table:
        block, known = Block.of(table, threshold), flags_of(flags)
        return sent(key, WHOLE, *block.window_digits(block.windows(known, block.copies(known))))

    def cut(key: tuple, table: pa.Table, flags: pa.Table) -> pa.Table:
        block, known = Block.of(table, threshold), flags_of(flags)
        copies = block.copies(known)
        windows = block.windows(known, copies)
        keys, owners = block.window_digits(windows)
        removed, kept = [], []
        for number, text, copy, (starts, digits) in zip(block.ids, block.texts, copies, windows):
            if copy:
                runs = np.array([[0, len(text)]] if len(text) >= threshold else [], dtype=np.int64).reshape(-1, 2)
            else:
                at = np.searchsorted(keys, digits)
                runs = covered(starts[known[WHOLE][at] | (owners[at] < number)], threshold)
            removed.append([{"start": a, "end": b} for a, b in runs.tolist()])
            borders = [0, *runs.ravel().tolist(), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        sizes = [len(t) for t in block.texts]
        return pa.table(
            [pa.array(block.ids), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())],
            names=["id", "n_bytes", "removed", "kept"],
        )

    def flagged(digits: DataFrame, name: str) -> DataFrame:
        return materialized(digits.groupBy("bucket", "pass").applyInArrow(flag_digits, FLAGS), name)

    by_block = blocks.groupBy("block")
    known = flagged(by_block.applyInArrow(send_texts, DIGITS), "whole-text")
    for send, name in ((send_first, "first-digit"), (send_whole, "whole-window")):
        known = known.union(flagged(by_block.cogroup(known.groupBy("block")).applyInArrow(send, DIGITS), name))
    result = "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    done = by_block.cogroup(known.groupBy("block")).applyInArrow(cut, result)
    nothing = F.array().cast("array<struct<start: long, end: long>>")
    unnamed = texts.where("id IS NULL").select("id", F.length("data").cast("long"), nothing, "data")
    return done.union(unnamed).withColumnRenamed("id", id_col)


def digits_schema() -> pa.Schema:
    return pa.schema(
        [("bucket", pa.int32()), ("pass", pa.int32()), ("block", pa.int64()), ("digits", pa.binary()), ("owners", pa.binary())]
    )


def covered(starts: np.ndarray, size: int) -> np.ndarray:
    """The maximal runs that windows of `size` from the sorted starts cover."""
    if not len(starts):
        return np.zeros((0, 2), dtype=np.int64)
    gap = np.flatnonzero(np.diff(starts) > size)
    first, last = np.concatenate([[0], gap + 1]), np.concatenate([gap, [len(starts) - 1]])
    return np.stack([starts[first], starts[last] + size], axis=1)
