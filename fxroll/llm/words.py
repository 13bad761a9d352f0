"""Words of whole texts and their hashed character features, a batch at a time with numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fxroll.llm.tokens import distinct_pieces, text_bytes

FEATURE_BITS = 18
# Longest part of a word that is looked at from its start; whole words are told apart up to it.
WIDTH = 24
# Text bytes looked at together; each takes some 100 bytes of memory for a moment.
SLICE_BYTES = 1_000_000


class Words(NamedTuple):
    """Runs of letters in a batch of texts, in lower case."""

    letters: np.ndarray  # bytes of all words, one after the other
    bounds: np.ndarray  # where each word starts in letters, and the end
    places: np.ndarray  # where each word starts in the texts' bytes
    firsts: np.ndarray  # index of each text's first word, and the number of words
    block: np.ndarray  # the texts' bytes
    offsets: np.ndarray  # where each text starts in block, and the end


def fold_case(block: np.ndarray) -> np.ndarray:
    """Lower case for ASCII and for accented Latin letters, keeping every byte in its place."""
    folded = block.copy()
    folded[(block >= 0x41) & (block <= 0x5A)] += 0x20
    if len(block) > 1:
        after = block[1:]
        accented = (block[:-1] == 0xC3) & (after >= 0x80) & (after <= 0x9E) & (after != 0x97)
        folded[1:][accented] += 0x20
    return folded


def words_of(texts: pa.Array) -> Words:
    """Words are runs of ASCII letters and non-ASCII characters; null is an empty text."""
    block, offsets = text_bytes(texts)
    folded = fold_case(block)
    letter = (folded >= 0x80) | ((folded >= 0x61) & (folded <= 0x7A))
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[starts] = letter[starts]  # texts do not run into each other
    places = np.flatnonzero(first)
    before = np.concatenate([[0], np.cumsum(letter)])
    bounds = np.append(before[places], before[-1])
    return Words(folded[letter], bounds, places, np.searchsorted(places, offsets), block, offsets)


def _mixed(values: np.ndarray, kind: int) -> np.ndarray:
    values = (values + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    return (values >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def distinct_features(
    words: Words, prefixes: tuple[int, ...], suffixes: tuple[int, ...] = (), grams: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Index of each word among the distinct ones, and a row of hashed features for each of those.

    Features are the whole word, its first and last bytes in the given lengths, and its first `grams`
    runs of three bytes.
    """
    coded = distinct_pieces(words.letters, words.bounds[:-1])
    _, bounds, data = coded.dictionary.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(coded.dictionary) + 1)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(1, np.uint8)
    starts, sizes = bounds[:-1], np.diff(bounds)

    def column(at: np.ndarray, there: np.ndarray) -> np.ndarray:
        return np.where(there, data[np.clip(at, 0, len(data) - 1)], 0).astype(np.uint64)

    base = np.uint64(257)
    features, running, heads = [], np.zeros(len(sizes), np.uint64), []
    for i in range(WIDTH):
        head = column(starts + i, sizes > i)
        heads.append(head)
        running = running * base + head
        if i + 1 in prefixes:
            features.append(_mixed(running, i + 1))
    features.append(_mixed(running + sizes.astype(np.uint64), 100))
    running = np.zeros(len(sizes), np.uint64)
    for i in range(max(suffixes, default=0)):
        running = running * base + column(bounds[1:] - 1 - i, sizes > i)
        if i + 1 in suffixes:
            features.append(_mixed(running, 200 + i))
    for i in range(grams):
        features.append(_mixed((heads[i] * base + heads[i + 1]) * base + heads[i + 2], 300))
    return coded.indices.to_numpy(), np.stack(features, axis=1)
