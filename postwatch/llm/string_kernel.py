"""A gap-weighted subsequence kernel on words, evaluated through lookup tables.

Two words are alike if they share many subsequences of three characters. A
subsequence may skip characters; each step that it spans weighs `DECAY`. So a
word keeps most of its likeness when characters are inserted or changed. Signs
between letters don't count as characters, however many there are. The
kernel is a dot product over all subsequences, hence any weighted sum of
kernel values with fixed words (landmarks) is one table with an entry for each
subsequence, and scoring a text costs the same for any number of landmarks.
"""

from __future__ import annotations

import numpy as np

from postwatch.llm.hashing import LOWER, SEPARATOR

DECAY, LONGEST_STEP = 0.5, 2
STEPS = [(a, b) for a in range(1, LONGEST_STEP + 1) for b in range(1, LONGEST_STEP + 1)]
REACH = 2 * LONGEST_STEP

#: Characters count as one of 64 codes: 0 is left out, 63 is the border of a word.
BORDER = 63
CODES = np.zeros(256, dtype=np.int32)
CODES[ord("a") : ord("z") + 1] = np.arange(1, 27)
CODES[0x80:0xC0] = 27 + np.arange(64) % 36
for digit, letter in zip(b"013457", b"oieast"):  # digits that stand for letters
    CODES[digit] = CODES[letter]
CODES = CODES[LOWER]
CODES[SEPARATOR] = BORDER


def text_codes(text: bytes) -> np.ndarray:
    """Codes of a text with a border at both ends, without its signs. Single characters
    between white space are joined, so that a spelled-out word is one word."""
    data = np.frombuffer(b" " + text + b" ", dtype=np.uint8)
    codes = CODES[data]
    border = codes == BORDER
    if len(codes) > 4:
        lone = border[2:-2] & border[:-4] & border[4:] & ~border[1:-3] & ~border[3:-1]
        codes[2:-2][lone] = 0
    return codes[codes > 0]


def subsequences(codes: np.ndarray):
    """For every pair of steps: its weight, and the subsequence from each position (0 if there is none)."""
    n = len(codes)
    padded = np.concatenate([codes, np.zeros(REACH, np.int32)])
    word = np.cumsum(padded == BORDER, dtype=np.int32)
    for a, b in STEPS:
        span = a + b
        first, middle, last = padded[:n], padded[a : a + n], padded[span : span + n]
        one_word = word[:n] == word[span - 1 : span - 1 + n]
        real = one_word & (first > 0) & (middle > 0) & (last > 0)
        yield DECAY ** (span - 2), (first << 12 | middle << 6 | last) * real


def word_starts(codes: np.ndarray) -> np.ndarray:
    """Positions of the borders before words."""
    border = codes == BORDER
    return np.flatnonzero(border[:-1] & ~border[1:])


def word_norms(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The number of characters of every word that count, as a scale for its kernel values."""
    counted = np.add.reduceat((codes > 0) & (codes != BORDER), starts, dtype=np.float64) if len(starts) else np.zeros(0)
    return np.sqrt(np.maximum(counted, 3))


def word_values(codes: np.ndarray, table: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every word the weighted sum of its subsequences' table entries (rows of the table for a matrix)."""
    total = np.zeros((len(codes), *table.shape[1:]), dtype=np.float32)
    for weight, found in subsequences(codes):
        total += np.float32(weight) * table[found]
    return np.add.reduceat(total, starts, axis=0) if len(starts) else total[:0]


def landmark_table(landmarks: list[str]) -> np.ndarray:
    """Entries [subsequence, landmark]: how strongly each landmark has it, scaled by the landmark's norm."""
    table = np.zeros((64**3, len(landmarks)), dtype=np.float32)
    for i, word in enumerate(landmarks):
        codes = text_codes(word.encode())
        for weight, found in subsequences(codes):
            np.add.at(table[:, i], found, np.float32(weight))
        table[:, i] /= word_norms(codes, word_starts(codes)[:1])[0]
    table[0] = 0
    return table
