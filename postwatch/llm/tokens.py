"""Token ids and token counts of whole texts, in Arrow batches.

Byte-level and word-level BPE tokenizers never join characters across a space or
line feed that is followed by a word, so a text can be cut there without
changing its tokens. Texts are cut at these safe boundaries; pieces that recur
(most words do) are encoded once per task. That makes a text's length
irrelevant for memory and saves most calls of the tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.llm.common import slices_by_bytes, text_or_empty

#: A space or line feed is a safe boundary if the next character is none of these: white
#: space and control characters (runs of white space form tokens of their
#: own), and "<", which may start a special token.
NOT_AFTER_A_CUT = r"\x00-\x20<\x7f-\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u206f\u3000\ufeff"
UNSAFE_GAP = re.compile(f"[ \n](?:[{NOT_AFTER_A_CUT}]|$)")
SAFE_CUT = re.compile(f" (?=[^{NOT_AFTER_A_CUT}])|(?=\n[^{NOT_AFTER_A_CUT}])")

#: Marks that never share a token with the word before them. An apostrophe does,
#: and "<" may start a special token.
MARKS = ".,;:!?*%$&#)"

#: Up to this one, Latin letters never combine with each other, and have one lower-case letter each.
LAST_LATIN = 0x12F
LATIN_LETTERS = "".join(c for c in map(chr, range(LAST_LATIN + 1)) if c.isalpha())
#: A word of Latin letters, perhaps after a line feed or before marks.
LATIN_WORD = re.compile(f"(\n?)([{LATIN_LETTERS}]+)([{re.escape(MARKS)}]*)")

#: Above so many pieces, a task forgets those that its texts don't use just now; bounds its memory.
REMEMBERED = 400_000

#: Bytes of text handled at a time.
BATCH_BYTES = 2 << 20


def safe_pieces(text: str) -> list[str]:
    """Cut a text at its safe boundaries. Every piece but the first begins with a
    line feed, or with a space that is left out."""
    return text.replace("\n", " \n").split(" ") if UNSAFE_GAP.search(text) is None else SAFE_CUT.split(text)


class PieceEncoder:
    """Encodes texts piece by piece with a tokenizer given as JSON text."""

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        self.known: dict[str, bytes] = {}
        # What the tokenizer's model gets to see of a word's letters, and in front of them after a space.
        self.mark = self._seen("x")[:-1]
        self.letters = {ord(c): self._seen(c)[len(self.mark) :] for c in LATIN_LETTERS}
        self.marks: dict[str, bytes] = {"": b""}
        alone, after_feed = (packed_ids(x) for x in self._encode(["x", "\nx"]))
        self.line_feed = after_feed.removesuffix(alone)

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _seen(self, letter: str) -> str:
        text, normalizer = f" {letter}", self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)[0][0]

    def _word(self, word: str, mark: str) -> bytes:
        """Ids of a word of Latin letters: normalizing and splitting treat each letter alone."""
        found = self.tokenizer.model.tokenize(mark + word.translate(self.letters))
        return array("I", [token.id for token in found]).tobytes()

    def _learn(self, cut: list[list[str]]) -> None:
        """Encode the pieces that aren't known yet.

        Most are a word with or without marks behind it. Both are looked up or
        encoded by themselves, so the same word with other marks costs little.
        """
        wanted = set().union(*(pieces[1:] for pieces in cut))
        if len(self.known) > REMEMBERED:
            self.known = {piece: self.known[piece] for piece in wanted.intersection(self.known)}
            self.marks = {"": b""}
        known, other, split = self.known, [], LATIN_WORD.fullmatch
        for piece in wanted.difference(known):
            found = split(piece)
            if found is None:
                other.append(piece)
                continue
            feed, word, marks = found.groups()
            if marks not in self.marks:
                self.marks[marks] = packed_ids(self._encode([marks])[0])
            if feed and self.mark:
                ids = self._word(word, "")
            else:
                ids = known.get(word)
                if ids is None:
                    ids = known[word] = self._word(word, self.mark)
            if feed or marks:
                known[piece] = (self.line_feed if feed else b"") + ids + self.marks[marks]
        for i in range(0, len(other), 10_000):
            part = other[i : i + 10_000]
            texts = [piece if piece[0] == "\n" else " " + piece for piece in part]
            known.update(zip(part, map(packed_ids, self._encode(texts))))

    def counts(self, texts: Iterable[str]) -> list[int]:
        """Number of tokens of every text."""
        cut = [safe_pieces(text) for text in texts]
        self._learn(cut)
        firsts = self._encode([pieces[0] for pieces in cut])
        return [
            len(first) + sum(map(len, map(self.known.__getitem__, pieces[1:]))) // 4 for first, pieces in zip(firsts, cut)
        ]

    def ids(self, texts: Iterable[str]) -> list[bytes]:
        """Token ids of every text as little-endian unsigned 32-bit numbers."""
        cut = [safe_pieces(text) for text in texts]
        self._learn(cut)
        firsts = self._encode([pieces[0] for pieces in cut])
        return [packed_ids(first) + b"".join(map(self.known.__getitem__, pieces[1:])) for first, pieces in zip(firsts, cut)]


def packed_ids(encoding) -> bytes:
    return array("I", encoding.ids).tobytes()


def tokenizer_json(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens and UTF-8 bytes of every text: the id, `n_bytes`, `n_tokens`.

    `tokenizer` is the path of a tokenizers JSON file with a byte-level or
    word-level BPE; no begin, end or other tokens are added, and special
    strings inside texts are taken as the library takes them by default. Only
    lengths leave the Python workers. Null counts as empty (0 tokens); ids may
    be null or repeat; an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    id_type = docs.schema[id_col].dataType.simpleString()

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model.value)
        for part in slices_by_bytes(batches, "text", BATCH_BYTES):
            n_bytes = pc.binary_length(part.column("text")).cast(pa.int64())
            n_tokens = pa.array(encoder.counts(part.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("id"), n_bytes, n_tokens], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(lengths, f"id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every text, cut into pieces of at most `capacity` tokens.

    Returns the id, `piece` (from 0), `start` (ids of the document before the
    piece), `length` and `ids` (little-endian unsigned 32-bit numbers). Every
    document ends with `end_id` if one is given. Only documents above the
    capacity are cut. Null counts as empty; without an end id, an empty text
    gives one piece of length 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    id_type = docs.schema[id_col].dataType.simpleString()
    end = b"" if end_id is None else int(end_id).to_bytes(4, "little")
    names = ["id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model.value)
        for part in slices_by_bytes(batches, "text", BATCH_BYTES):
            rows: list[int] = []
            places: list[int] = []
            ids: list[bytes] = []
            for row, text_ids in enumerate(encoder.ids(part.column("text").to_pylist())):
                text_ids += end
                for place, at in enumerate(range(0, max(len(text_ids), 1), 4 * capacity)):
                    rows.append(row)
                    places.append(place)
                    ids.append(text_ids[at : at + 4 * capacity])
            numbers = np.array(places, dtype=np.int64)
            lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(pa.array(rows, pa.int64())),
                    pa.array(numbers.astype(np.int32)),
                    pa.array(numbers * capacity),
                    pa.array(lengths),
                    pa.array(ids, pa.binary()),
                ],
                names,
            )

    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    schema = f"id {id_type}, piece int, start long, length long, ids binary"
    return rows.mapInArrow(cut, schema).withColumnRenamed("id", id_col)
