"""64-bit fingerprints of words and word shingles, computed for many texts at once.

A word's fingerprint is a polynomial over its bytes, taken from running sums,
so a whole batch of texts needs a fixed number of numpy passes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)

#: Bytes that separate words: the space, and tab to carriage return.
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_SEPARATORS = [bytes([x]) for x in np.flatnonzero(SEPARATOR).tolist()]
_ANY_SEPARATOR = re.compile(b"[" + b"".join(_SEPARATORS) + b"]")

#: Texts above this many characters are fingerprinted in parts.
LONG_TEXT = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finalizer of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; only the longest table is kept."""
    table = _POWERS.get(base, np.ones(1, dtype=np.uint64))
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
    _POWERS[base] = table
    return table[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray | None = None) -> np.ndarray:
    """A fingerprint of data[start:end] for every span; bytes that aren't `kept` don't count."""
    values = _BYTE_VALUES[data]
    if kept is None:
        place = None
        values *= powers(_BASE, len(data))
    else:
        place = np.concatenate([[0], np.cumsum(kept)])
        values = np.where(kept, values * powers(_BASE, len(data) + 1)[place[:-1]], np.uint64(0))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    shift = powers(_INVERSE, len(data) + 1)[starts if place is None else place[starts]]
    return mix((sums[ends] - sums[starts]) * shift)


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums over data[:0], data[:1], ... from which `window_hashes` are taken."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    return sums


def window_hashes(sums: np.ndarray, size: int, starts: np.ndarray | None = None) -> np.ndarray:
    """A fingerprint of the `size` bytes from every start (or from all possible starts)."""
    if starts is None:
        return (sums[size:] - sums[:-size]) * powers(_INVERSE, len(sums))[: len(sums) - size]
    return (sums[starts + size] - sums[starts]) * powers(_INVERSE, len(sums))[starts]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes between separators."""
    inside = np.concatenate([[False], ~SEPARATOR[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def parts_at_white_space(text: bytes, limit: int, whole_words: bool = False) -> Iterator[bytes]:
    """A text in parts that begin at white space, so that memory doesn't depend on its length.

    Only a word longer than the limit is cut; with `whole_words` its part grows instead.
    """
    at = 0
    while len(text) - at > limit:
        cut = max(text.rfind(c, at + 1, at + limit) for c in _SEPARATORS)
        if cut < 0:
            end = _ANY_SEPARATOR.search(text, at + limit) if whole_words else None
            cut = end.start() if end else len(text) if whole_words else at + limit
        yield text[at:cut]
        at = cut
    yield text[at:]


def joined_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by a line break, and where each text starts."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in encoded])]).astype(np.int64)
    return np.frombuffer(b"\n".join([*encoded, b""]), dtype=np.uint8), offsets


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint of every `size` consecutive words; none if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        total = (total ^ words[i : i + n]) * np.uint64(_BASE)
        total ^= total >> np.uint64(32)
    return mix(total)


def word_hashes(text: str) -> np.ndarray:
    """Fingerprints of a text's words with A-Z lower-cased, for a text of any length."""
    found = []
    for part in parts_at_white_space(text.encode("utf-8", "surrogatepass"), LONG_TEXT, whole_words=True):
        data = LOWER[np.frombuffer(part, dtype=np.uint8)]
        found.append(span_hashes(data, *word_spans(data)))
    return np.concatenate(found)


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """The sorted, distinct word shingles of every text, with A-Z lower-cased.

    A text with fewer than `size` words has one shingle of all its words; one
    without words has none.
    """
    if any(len(t) > LONG_TEXT for t in texts):
        return [_shingles(word_hashes(t), size) for t in texts]
    data, offsets = joined_bytes(texts)
    data = LOWER[data]
    starts, ends = word_spans(data)
    words = span_hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    return [_shingles(words[a:b], size) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    found = np.sort(sequence_hashes(words, min(size, len(words)))) if len(words) else words
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found
