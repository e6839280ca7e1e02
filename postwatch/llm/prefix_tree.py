"""Conversations merged into prefix trees of tokens for training.

Conversations that begin with the same turns share these turns' tokens: each
distinct run of turns is one path of a tree, and its tokens are emitted once,
depth-first. Every conversation holds what it adds to the tree, with position
ids that continue those of the turns before it, and the intervals of the token
stream that its tokens may attend to: its ancestors' and its own.

Turns are written as `<|im_start|>role<|im_sep|>text<|im_end|>`. Inside roles
and texts, `\\` is doubled and `<|` becomes `<\\|`, so that no text can pose as
markup, and the original can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwatch.llm.common import materialized, slices_by_bytes, text_or_empty
from postwatch.llm.tokens import PieceEncoder, tokenizer_json

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)


def escaped(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def tokenized_turns(turns: DataFrame, tokenizer: str, learned_role: str) -> DataFrame:
    """`(conv, turn, role, text, ids, learned)`: a turn's markup and text as token
    ids, and which of them are text of the role that the model learns."""
    model = turns.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    fields = turns.select("conv", "turn").schema

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model.value, special_as_text=True)
        for part in slices_by_bytes(batches, "text", 4 << 20):
            roles = part.column("role").to_pylist()
            heads = encoder.ids([START + escaped(role) + SEPARATOR for role in roles])
            texts = encoder.ids(map(escaped, part.column("text").to_pylist()))
            end = encoder.ids([END])[0]
            ids = [np.frombuffer(h + t + end, dtype="<u4").view(np.int32) for h, t in zip(heads, texts)]
            learned = []
            for role, head, text, own in zip(roles, heads, texts, ids):
                mask = np.zeros(len(own), dtype=bool)
                if role == learned_role:
                    mask[len(head) // 4 : (len(head) + len(text)) // 4] = True
                learned.append(mask)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(learned, pa.list_(pa.bool_()))],
                [*part.schema.names, "ids", "learned"],
            )

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    return turns.select("conv", "turn", "role", "text").mapInArrow(
        tokenize, f"{types}, role string, text string, ids array<int>, learned array<boolean>"
    )


def merge_conversations(
    conversations: DataFrame,
    tokenizer: str,
    learned_role: str = "assistant",
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation, with the tokens that it adds to its prefix tree.

    Columns: the conversation id; `tree` (number of the tree); `offset` (where
    its tokens start in the stream of all trees, which is in depth-first order);
    `input_ids`, `position_ids` and `loss_mask` of its own tokens; and
    `attention`, the intervals that make up the whole conversation from its
    first turn, each with `start`, `end` and the `offset` of the row that holds
    it. A token sees these intervals up to itself. A conversation that repeats
    or begins another one adds no tokens, but has intervals.

    Turns are ordered by turn, role and text (null turns first). Null roles and
    texts count as empty. Rows without a conversation id belong to no
    conversation and are left out. Turns are told apart by 128-bit hashes.
    Other columns are ignored; an empty table gives an empty result.
    """
    rows = conversations.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    )
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.size("ids").cast("long")
    turns = (
        tokenized_turns(rows, tokenizer, learned_role)
        .withColumn("k", F.row_number().over(in_order))
        .withColumn("hash", F.xxhash64("role", "text"))
        .withColumn("path_a", F.bit_xor(F.xxhash64("k", "role", "text")).over(so_far))
        .withColumn("path_b", F.bit_xor(F.xxhash64("text", "k", "role")).over(so_far))
        .withColumn("position", F.sum(size).over(so_far) - size)
        .select("conv", "k", "hash", "path_a", "path_b", "position", size.alias("size"), "ids", "learned")
    )
    turns = materialized(turns, "turns")

    # Sorting by the turns' hashes puts conversations with common turns next to each other.
    path = F.transform(F.sort_array(F.collect_list(F.struct("k", "hash"))), lambda t: t["hash"])
    paths = turns.groupBy("conv").agg(path.alias("path"))
    ordered = paths.repartitionByRange("path", "conv").sortWithinPartitions("path", "conv")
    ranks = materialized(ordered.select("conv", F.monotonically_increasing_id().alias("rank")), "conversation-order")

    # A run of turns belongs to the first conversation that has it.
    ranked = turns.drop("hash", "ids", "learned").join(ranks, "conv")
    same = ["k", "path_a", "path_b"]
    owners = ranked.groupBy(*same).agg(F.min("rank").alias("owner"))
    owned = materialized(ranked.join(owners, same).drop("path_a", "path_b"), "turn-owners")

    own = F.when(F.col("owner") == F.col("rank"), F.struct("position", "size"))
    added = owned.groupBy("conv", "rank").agg(
        F.min(own["position"]).alias("from"),
        F.coalesce(F.sum(own["size"]), F.lit(0)).alias("added"),
        F.min(F.when(F.col("k") == 1, F.col("owner"))).alias("tree"),
    )
    added = materialized(with_offsets(added), "tree-offsets")

    holders = added.where("added > 0").select(F.col("rank").alias("owner"), F.col("from").alias("held_from"), "offset")
    start = F.col("offset") + F.col("first") - F.col("held_from")
    intervals = (
        owned.groupBy("conv", "owner")
        .agg(F.min("position").alias("first"), F.sum("size").alias("length"))
        .join(holders, "owner")
        .select("conv", F.struct("first", start.alias("start"), (start + F.col("length")).alias("end"), "offset").alias("i"))
        .groupBy("conv")
        .agg(F.sort_array(F.collect_list("i")).alias("i"))
        .select("conv", F.transform("i", lambda i: F.struct(i["start"], i["end"], i["offset"])).alias("attention"))
    )
    new_turns = owned.where("owner = rank").select("conv", "k")
    tokens = (
        turns.join(new_turns, ["conv", "k"], "left_semi")
        .groupBy("conv")
        .agg(F.sort_array(F.collect_list(F.struct("k", "ids", "learned"))).alias("t"))
        .select("conv", F.flatten("t.ids").alias("input_ids"), F.flatten("t.learned").alias("loss_mask"))
    )
    nothing = F.array()
    last = F.col("from") + F.col("added") - 1
    return (
        added.join(tokens, "conv", "left")
        .join(intervals, "conv")
        .select(
            F.col("conv").alias(conv_col),
            "tree",
            "offset",
            F.coalesce("input_ids", nothing.cast("array<int>")).alias("input_ids"),
            F.when(F.col("added") > 0, F.sequence("from", last)).otherwise(nothing.cast("array<bigint>")).alias("position_ids"),
            F.coalesce("loss_mask", nothing.cast("array<boolean>")).alias("loss_mask"),
            "attention",
        )
    )


def with_offsets(added: DataFrame) -> DataFrame:
    """Add `offset`: the tokens that rows of lower rank add. Ranks hold their
    partition in the high bits, so sums within and over partitions suffice."""
    part = F.shiftright("rank", 33).alias("part")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = added.groupBy(part).agg(F.sum("added").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("parts_before"))
    within = Window.partitionBy("part").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    return (
        added.withColumn("part", part)
        .withColumn("before", F.coalesce(F.sum("added").over(within), F.lit(0)))
        .join(parts, "part")
        .withColumn("offset", F.col("parts_before") + F.col("before"))
        .drop("part", "before", "parts_before")
    )


def read_back(merged: DataFrame, tokenizer: str, conv_col: str = "conv_id") -> DataFrame:
    """Conversations restored from `merge_conversations`' output.

    Returns the id, `formatted` (the text with its markup), `turns` (role and
    text) and `learned` (all text under the loss mask).
    """
    model = merged.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    wanted = merged.select(F.col(conv_col).alias("conv"), F.posexplode("attention").alias("nth", "i"))
    wanted = wanted.select("conv", "nth", "i.offset", (F.col("i.start") - F.col("i.offset") + 1).alias("at"), (F.col("i.end") - F.col("i.start")).alias("n"))
    held = materialized(merged.where(F.size("input_ids") > 0).select("offset", "input_ids", "loss_mask"), "tree-tokens")
    cut = lambda name: F.slice(name, F.col("at").cast("int"), F.col("n").cast("int")).alias(name)
    whole = (
        wanted.join(held, "offset")
        .select("conv", F.struct("nth", cut("input_ids"), cut("loss_mask")).alias("p"))
        .groupBy("conv")
        .agg(F.sort_array(F.collect_list("p")).alias("p"))
        .select("conv", F.flatten("p.input_ids").alias("ids"), F.flatten("p.loss_mask").alias("mask"))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = PieceEncoder(model.value).tokenizer.decode
        for batch in batches:
            formatted, turns, learned = [], [], []
            for ids, mask in zip(batch.column("ids").to_pylist(), batch.column("mask").to_pylist()):
                text = text_of(ids, skip_special_tokens=False)
                formatted.append(text)
                turns.append([{"role": unescaped(r), "text": unescaped(t)} for r, t in TURN.findall(text)])
                edges = np.flatnonzero(np.diff(np.array([False, *mask, False]).astype(np.int8)))
                runs = zip(edges[::2].tolist(), edges[1::2].tolist())
                learned.append("".join(unescaped(text_of(ids[a:b], skip_special_tokens=False)) for a, b in runs))
            turn = pa.struct([("role", pa.string()), ("text", pa.string())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv"), pa.array(formatted), pa.array(turns, pa.list_(turn)), pa.array(learned)],
                ["conv", "formatted", "turns", "learned"],
            )

    conv_type = merged.schema[conv_col].dataType.simpleString()
    schema = f"conv {conv_type}, formatted string, turns array<struct<role: string, text: string>>, learned string"
    return whole.mapInArrow(decode, schema).withColumnRenamed("conv", conv_col)


def turns_text(turns: Column) -> Column:
    """All turns as role, line break, text, line break."""
    return F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
