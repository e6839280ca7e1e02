"""Toxicity scores from a subsequence kernel machine on words.

A support vector machine separates words that mark toxic texts from other
words. It works on Nyström features: kernel values with landmark words, made
orthogonal. As the kernel allows gaps, insults with inserted or changed
characters score like the plain ones. A text's score follows from its words'
margins: how many are positive, for its length, and how high the highest are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.llm.common import materialized, sample_rows, slices_by_bytes, text_or_empty
from postwatch.llm.hashing import parts_at_white_space
from postwatch.llm.string_kernel import landmark_table, text_codes, word_norms, word_starts, word_values

#: Labelled rows and distinct words that training uses at most.
MOST_ROWS, MOST_WORDS = 4000, 80_000

MARKED_LANDMARKS, OTHER_LANDMARKS = 96, 160
CHUNK_BYTES = 1 << 18


@dataclass
class ToxicityModel:
    """Table entries and bias of the machine on words, and weights for a text's margins."""

    table: np.ndarray
    bias: float
    weights: np.ndarray | None = None

    def margins(self, text: str) -> np.ndarray:
        """How many words are positive, the same by the root of the text's length in
        words, its highest margin and the mean of the three highest."""
        words, positive, top = 0, 0.0, np.full(3, -1.0)
        for part in parts_at_white_space(text.encode("utf-8", "surrogatepass"), CHUNK_BYTES):
            codes = text_codes(part)
            starts = word_starts(codes)
            found = word_values(codes, self.table, starts) / word_norms(codes, starts) + self.bias
            words += len(found)
            positive += np.clip(found, 0, 1).sum()
            top = np.sort(np.concatenate([top, np.partition(found, -3)[-3:] if len(found) > 3 else found]))[-3:]
        top = np.clip(top, -1, 2)
        return np.array([np.log1p(positive), np.log1p(positive / max(words, 1) ** 0.5), top[-1], top.mean(), 1.0])

    def score(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(margins @ self.weights, -50, 50)))


def fit_word_machine(words: list[str], toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> ToxicityModel:
    """Train on words with the number of toxic and of clean texts that have them.

    Words that toxic texts have significantly more often than chance are the
    positive examples. The squared hinge loss is minimised by Newton steps.
    """
    seen = (toxic + clean).astype(np.float64)
    expected = seen * n_toxic / (n_toxic + n_clean)
    excess = (toxic - expected) / np.sqrt(expected)
    label = np.where((excess > 4) & (toxic >= 3), 1.0, -1.0)
    if not (label > 0).any():
        return ToxicityModel(np.zeros(64**3, np.float32), -1.0)
    marked = np.argsort(-excess * (label > 0), kind="stable")[: min(MARKED_LANDMARKS, int((label > 0).sum()))]
    others = np.flatnonzero(label < 0)
    others = others[np.linspace(0, len(others) - 1, min(OTHER_LANDMARKS, len(others))).astype(int)]
    landmarks = [words[i] for i in [*marked, *others]]
    groups = [landmarks[i : i + 32] for i in range(0, len(landmarks), 32)]  # bounds the memory for tables

    def kernel(part: list[str], table: np.ndarray) -> np.ndarray:
        codes = text_codes(" ".join(part).encode("utf-8", "surrogatepass"))
        starts = word_starts(codes)
        return word_values(codes, table, starts) / word_norms(codes, starts)[:, None]

    own = np.concatenate([kernel(landmarks, landmark_table(group)) for group in groups], axis=1)
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    large = values > 1e-3 * values.max()
    orthogonal = vectors[:, large] / np.sqrt(values[large])
    # Kernel values are added up in their orthogonal form, so that only one array of this size exists.
    features = np.zeros((len(words), orthogonal.shape[1] + 1), np.float32)
    features[:, -1] = 1
    for i, group in enumerate(groups):
        table, turn = landmark_table(group), orthogonal[32 * i : 32 * i + len(group)].astype(np.float32)
        for at in range(0, len(words), 2000):
            features[at : at + 2000, :-1] += kernel(words[at : at + 2000], table) @ turn

    weight = np.sqrt(seen)
    weight[label > 0] *= 0.05 * weight[label < 0].sum() / weight[label > 0].sum()
    weight /= weight.sum()
    smooth = np.eye(features.shape[1]) * 1e-5
    smooth[-1, -1] = 1e-12
    machine = np.zeros(features.shape[1])
    for _ in range(30):
        left, right = smooth.copy(), np.zeros(len(machine))
        for at in range(0, len(words), 8192):  # bounds the memory for copies
            part, sign = features[at : at + 8192].astype(np.float64), label[at : at + 8192]
            active = sign * (part @ machine) < 1
            weighted = part[active].T * weight[at : at + 8192][active]
            left += weighted @ part[active]
            right += weighted @ sign[active]
        step = np.linalg.solve(left, right)
        done = np.abs(step - machine).max() < 1e-6
        machine = step
        if done:
            break
    share = orthogonal @ machine[:-1]
    table = sum(landmark_table(group) @ share[32 * i : 32 * i + len(group)] for i, group in enumerate(groups))
    return ToxicityModel(table.astype(np.float32), float(machine[-1]))


def fit_weights(margins: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on a text's margins."""
    weights, ridge = np.zeros(margins.shape[1]), 1e-2
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(margins @ weights, -50, 50)))
        slope = (margins.T * (p * (1 - p))) @ margins + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(slope, margins.T @ (toxic - p) - ridge * weights)
    return weights


def train_toxicity(labelled: DataFrame, most_rows: int = MOST_ROWS, most_words: int = MOST_WORDS) -> ToxicityModel:
    """Fit a model on `(doc_id, text, toxic)`, of which at most `most_rows` are used.

    Rows without a text or label are left out. Of words seen in one text only,
    a tenth is used, and at most `most_words` words in all. Without labelled
    rows of both kinds every text gets the share of toxic ones, or 0.
    """
    usable = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "text", "toxic")
    sample = materialized(sample_rows(usable, "doc_id", most_rows), "labelled-sample")
    kinds = {int(r["toxic"]): r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = kinds.get(1, 0), kinds.get(0, 0)
    if not n_toxic or not n_clean:
        bias = -50.0 if not n_toxic else 50.0
        return ToxicityModel(np.zeros(64**3, np.float32), -1.0, np.array([0, 0, 0, 0, bias]))
    token = F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+")))
    words = sample.select("toxic", token.alias("word")).select("toxic", F.regexp_replace("word", r"^\W+|\W+$", "").alias("word"))
    counted = (
        words.where("length(word) BETWEEN 2 AND 40 AND word NOT RLIKE '[\\\\s\\\\p{Z}\\\\p{C}]'")
        .groupBy("word")
        .agg(F.sum("toxic").cast("long").alias("toxic"), F.sum(1 - F.col("toxic")).cast("long").alias("clean"))
        .where((F.col("toxic") + F.col("clean") > 1) | (F.pmod(F.crc32(F.col("word").cast("binary")), F.lit(10)) == 0))
        .orderBy(F.desc(F.col("toxic") + F.col("clean") > 1), F.crc32(F.col("word").cast("binary")), "word")
        .limit(most_words)
        .toPandas()
    )
    known = [bool(len(word_starts(text_codes(w.encode()))) == 1) for w in counted["word"]]
    counted = counted[known]
    model = fit_word_machine(
        counted["word"].tolist(), counted["toxic"].to_numpy(), counted["clean"].to_numpy(), n_toxic, n_clean
    )
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = [shared.value.margins(t).tolist() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(margins, pa.list_(pa.float64()))], ["toxic", "margins"]
            )

    rows = sample.select(F.col("toxic").cast("long").alias("toxic"), "text")
    measured = rows.mapInArrow(measure, "toxic long, margins array<double>").toPandas()
    model.weights = fit_weights(np.array(measured["margins"].tolist()), measured["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and a `score` from 0 to 1 for every row, from its whole text.

    Null and empty texts score like a text without any marked word. Ids may be
    null or repeat; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_bytes(batches, "text", 4 << 20):
            margins = np.array([shared.value.margins(t) for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(shared.value.score(margins))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(score, f"id {id_type}, score double").withColumnRenamed("id", id_col)
