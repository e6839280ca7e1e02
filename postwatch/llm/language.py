"""Language identification with averaged subword embeddings.

Every sequence of two to four bytes of a text (white space marks word borders)
is hashed to an embedding; a text is the mean of its embeddings, and a linear
softmax turns it into probabilities. Both are trained together by stochastic
gradient descent. A temperature and a rejection threshold are then set on texts
left out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.llm.common import materialized, sample_rows, slices_by_bytes, text_or_empty
from postwatch.llm.hashing import LOWER, SEPARATOR

UNDETERMINED = "und"

#: Labelled rows that training uses at most.
MOST_ROWS = 2000

BUCKET_BITS, DIMENSIONS, SIZES = 15, 12, (2, 3, 4)
CHUNK_BYTES = 1 << 18

_FOLDED = np.where(SEPARATOR, 0x20, LOWER).astype(np.uint32)


def subword_buckets(text: bytes) -> Iterator[np.ndarray]:
    """The buckets of a text's subwords, some at a time."""
    data = np.frombuffer(b" " + text + b" ", dtype=np.uint8)
    for at in range(0, len(data), CHUNK_BYTES):
        codes = _FOLDED[data[at : at + CHUNK_BYTES + SIZES[-1] - 1]]
        rolled = codes[:-1] * np.uint32(0x01000193) ^ codes[1:] if len(codes) > 1 else codes[:0]
        for size in SIZES:
            if size > 2:
                rolled = rolled[:-1] * np.uint32(0x01000193) ^ codes[size - 1 :]
            own = min(len(rolled), CHUNK_BYTES)
            yield (rolled[:own] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


@dataclass
class LanguageModel:
    """`table` holds each bucket's share in the languages' scores (embedding times softmax weights)."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        total, n = np.zeros(self.table.shape[1]), 0
        for buckets in subword_buckets(text.encode("utf-8", "surrogatepass")):
            total += self.table[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        return total / max(n, 1) + self.bias

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, calibrated probability, and whether it is high enough to rely on."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        chances = softmax(self.logits(text) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.threshold)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_labels: int, epochs: int = 8, rate: float = 2.0):
    """Train embeddings and softmax weights on bags of (buckets, shares)."""
    rng = np.random.default_rng(5)
    embedding = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    weights, bias = rng.normal(0, 0.1, (DIMENSIONS, n_labels)), np.zeros(n_labels)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(bags)):
            buckets, shares = bags[i]
            mean = shares @ embedding[buckets]
            error = softmax(mean @ weights + bias)
            error[labels[i]] -= 1
            embedding[buckets] -= step * 10 * shares[:, None] * (weights @ error)
            weights -= 0.1 * step * np.outer(mean, error)
            bias -= 0.01 * step * error
    return (embedding @ weights).astype(np.float32), bias


def train_language_model(
    labelled: DataFrame, most_rows: int = MOST_ROWS, precision: float = 0.99, id_col: str = "doc_id"
) -> LanguageModel:
    """Fit a model on `text` and `lang`, of which at most `most_rows` rows are used.

    Rows without a text or language are left out. A fifth of the sample sets
    the temperature and the threshold above which predictions reach
    `precision`. Without usable rows the model answers `und`.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select(id_col, "text", "lang")
    sample = materialized(sample_rows(usable, id_col, most_rows), "language-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                totals = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
                for buckets in subword_buckets(text.encode("utf-8", "surrogatepass")):
                    totals += np.bincount(buckets, minlength=len(totals))
                used = np.flatnonzero(totals)
                found.append((used.astype(np.int32), (totals[used] / max(totals.sum(), 1)).astype(np.float32)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("lang"),
                    pa.array([b for b, _ in found], pa.list_(pa.int32())),
                    pa.array([s for _, s in found], pa.list_(pa.float32())),
                ],
                ["lang", "buckets", "shares"],
            )

    rows = sample.select("lang", "text").mapInArrow(count, "lang string, buckets array<int>, shares array<float>").toPandas()
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0))
    labels = rows["lang"].map(languages.index).to_numpy()
    bags = [(np.asarray(b), np.asarray(s, dtype=np.float64)) for b, s in zip(rows["buckets"], rows["shares"])]
    checked = np.arange(len(bags)) % 5 == 4
    trained = np.flatnonzero(~checked)
    model = LanguageModel(languages, *fit([bags[i] for i in trained], labels[trained], len(languages)))
    if checked.any():
        logits = np.array([s @ model.table[b] + model.bias for (b, s), c in zip(bags, checked) if c])
        calibrate(model, logits, labels[checked], precision)
    return model


def calibrate(model: LanguageModel, logits: np.ndarray, labels: np.ndarray, precision: float) -> None:
    """Set the temperature with the best likelihood, and the lowest threshold that gives the precision."""
    options = np.geomspace(0.25, 8, 41)
    own = np.arange(len(labels))
    likelihood = [np.log(softmax(logits / t)[own, labels] + 1e-12).mean() for t in options]
    model.temperature = float(options[int(np.argmax(likelihood))])
    chances = softmax(logits / model.temperature)
    order = np.argsort(-chances.max(axis=1))
    right = np.cumsum((chances.argmax(axis=1) == labels)[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right >= precision)
    model.threshold = float(chances.max(axis=1)[order[enough[-1]]]) if len(enough) else 1.0


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, `lang_pred`, `score` (0 to 1) and `accepted` for every row, from its whole text.

    Texts that are null or have no letter are `und` with score 0. `accepted` is
    false where the score is below the calibrated threshold. Ids may be null or
    repeat; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_bytes(batches, "text", 4 << 20):
            found = [shared.value.predict(t) for t in part.column("text").to_pylist()]
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    schema = f"id {id_type}, lang_pred string, score double, accepted boolean"
    return rows.mapInArrow(predict, schema).withColumnRenamed("id", id_col)
