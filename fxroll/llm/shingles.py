"""Hashed word shingles of whole texts, a batch at a time with numpy.

Words are what stands between white space (space, tab to carriage return), with A-Z in lower case.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fxroll.llm.tokens import text_bytes

SHINGLE_WORDS = 5
# Text bytes hashed at a time. Each takes some 50 bytes of memory for a moment, in every task of an executor at once;
# larger slices are no faster.
SLICE_BYTES = 250_000

GAP = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences between values over all 64 bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
BYTE_VALUES[0x41:0x5B] = BYTE_VALUES[0x61:0x7B]


class HashedWords(NamedTuple):
    """Words of a batch of texts."""

    hashes: np.ndarray  # 64 bits each
    firsts: np.ndarray  # index of each text's first word, and the number of words
    starts: np.ndarray  # where each word starts in the texts' bytes
    ends: np.ndarray
    block: np.ndarray  # the texts' bytes
    offsets: np.ndarray  # where each text starts in block, and the end


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def hashed_words(texts: pa.Array) -> HashedWords:
    """Hash every word; the hash depends on the word's bytes alone. Null is an empty text."""
    block, offsets = text_bytes(texts)
    solid = ~GAP[block]
    before = np.zeros(len(block), bool)
    before[1:] = solid[:-1]
    before[offsets[:-1][offsets[:-1] < len(block)]] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.zeros(len(block), bool)
    after[:-1] = solid[1:]
    last = offsets[1:] - 1
    after[last[last >= 0]] = False
    ends = np.flatnonzero(solid & ~after) + 1
    # Differences of running sums of value * m^position, moved back to position 0.
    running = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[block] * _powers(MULTIPLIER, len(block))[:-1], out=running[1:])
    hashes = mixed((running[ends] - running[starts]) * _powers(INVERSE, len(block))[starts])
    return HashedWords(hashes, np.searchsorted(starts, offsets), starts, ends, block, offsets)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of every run of SHINGLE_WORDS words; of all words if there are fewer; nothing without words."""
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(MULTIPLIER) + words[k : k + count]
    return mixed(total)
