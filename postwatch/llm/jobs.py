"""Jobs over a data folder: each takes (spark, folder) and returns a DataFrame.

A folder holds `documents` (doc_id, text, lang, source), `labels` (doc_id,
toxic), `benchmark` (item_id, text) and `conversations` (conv_id, turn, role,
text) as Parquet tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.llm import (
    decontamination,
    exact_dedup,
    language,
    near_dedup,
    packing,
    personal_data,
    prefix_tree,
    repeated_passages,
    tokens,
    toxicity,
)
from postwatch.llm.common import materialized, sample_rows, table_path, tokenizer_file
from postwatch.session import new_work_dir

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOXIC_FROM = 0.3


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 1,024 tokens."""
    counts = tokens.count_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def new_digest_index(spark: SparkSession) -> exact_dedup.DigestIndex:
    """An index of its own for one run."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return exact_dedup.DigestIndex(
        spark, f"text_digests_{uuid.uuid4().hex}", new_work_dir(spark, "digest-index"), buckets
    )


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which one stays."""
    return exact_dedup.deduplicate(documents(spark, folder), new_digest_index(spark))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % alike."""
    return near_dedup.find_near_duplicates(documents(spark, folder), percent=85, shingle_words=3)


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-byte passages of earlier ones."""
    cut = repeated_passages.remove_repeated_passages(documents(spark, folder))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def fold(n: int):
    """A document's fold out of `n`, from its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n))


def identify_document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; fold 0 of 5 is held out of training."""
    docs = documents(spark, folder)
    model = language.train_language_model(docs.where(fold(5) != 0))
    found = language.identify_language(docs, model)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score", "accepted")


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """A model from the labelled documents outside fold 2 of 4."""
    labels = spark.read.parquet(table_path(folder, "labels")).where(fold(4) != 2).where("toxic IS NOT NULL")
    chosen = sample_rows(labels.select("doc_id", "toxic"), "doc_id", toxicity.MOST_ROWS)
    return toxicity.train_toxicity(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; fold 2 of 4 is held out of training."""
    docs = documents(spark, folder)
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, folder))
    toxic = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", toxic.alias("predicted"))


def find_document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, and which."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    return decontamination.find_benchmark_leaks(documents(spark, folder), benchmark)


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of plain spans, and all spans."""
    found = personal_data.find_personal_data(documents(spark, folder))
    plain = F.filter("spans", lambda s: ~s["hidden"])
    counts = [
        F.size(F.filter(plain, personal_data.of_kind(kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.as_text(plain), 256).alias("base_sha256"),
        personal_data.as_text(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain)).cast("long").alias("n_hidden"),
    )


def restored_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations as prefix trees and digest what can be read back from them."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    merged = materialized(prefix_tree.merge_conversations(conversations, tokenizer), "merged-conversations")
    return prefix_tree.read_back(merged, tokenizer).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(prefix_tree.turns_text(F.col("turns")), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def packed(docs: DataFrame) -> DataFrame:
    """Every document's token pieces and their places in 4,096-token sequences."""
    pieces = tokens.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS, END_OF_DOCUMENT)
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(checked, packing.Capacity(SEQUENCE_TOKENS), weights=(1.0, 1.0, 1.0))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places in training sequences for all documents."""
    return packed(documents(spark, folder))
