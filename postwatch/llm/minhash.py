"""SuperMinHash signatures of sets of 64-bit elements."""

from __future__ import annotations

import numpy as np

from postwatch.llm.hashing import mix

_STEP = 0x9E3779B97F4A7C15


def _step(times: int) -> np.uint64:
    return np.uint64(_STEP * times % 2**64)

#: Elements handled at a time; bounds the memory for their permutations.
BLOCK = 8192


def superminhash(elements: np.ndarray, slots: int = 64) -> np.ndarray:
    """The signature of a set: `slots` numbers, all infinite for an empty set.

    Every element deals the ranks 0, 1, 2, ... to the slots in a random order
    of its own, adds a random fraction to each, and every slot keeps the
    smallest number it gets. As an element's ranks are all different, the slots
    are less alike by chance than with independent hash functions. Rank j is
    dealt to all elements at once. Once no slot holds more than j, further
    ranks can't change anything and the work ends; for most texts that is after
    the first rank.
    """
    signature = np.full(slots, np.inf)
    for at in range(0, len(elements), BLOCK):
        part = elements[at : at + BLOCK]
        rows, order = np.arange(len(part)), None
        for rank in range(slots):
            if signature.max() <= rank:
                break
            fraction = (mix(part + _step(2 * rank + 1)) >> np.uint64(11)) * 2.0**-53
            pick = (rank + mix(part + _step(2 * rank + 2)) % np.uint64(slots - rank)).astype(np.int64)
            if rank == 0:
                slot, first_pick = pick, pick
            else:
                if order is None:
                    order = np.tile(np.arange(slots, dtype=np.int16), (len(part), 1))
                    order[rows, first_pick] = 0
                    order[:, 0] = first_pick
                slot = order[rows, pick]
                order[rows, pick] = order[:, rank]
                order[:, rank] = slot
            np.minimum.at(signature, slot, rank + fraction)
    return signature


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every `rows` consecutive slots; equal slots give equal keys."""
    bits = signature.view(np.uint64).reshape(-1, rows)
    keys = np.arange(1, len(bits) + 1, dtype=np.uint64) * _step(1)
    for i in range(rows):
        keys = mix(keys ^ bits[:, i])
    return keys.view(np.int64)
