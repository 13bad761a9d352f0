"""Byte-level BPE encoding of whole texts, batch by batch inside Spark tasks.

A byte-level BPE never merges across the pre-tokenizer's cuts, and some cuts are certain from two
neighbouring characters alone: before a space or line feed that follows a visible character, and
between an ASCII letter and a full stop or comma. Texts are cut there, every distinct piece is
encoded once with the tokenizers library, and the pieces' ids are put back in order. The result is
exactly the library's encoding of the whole text, several times faster, since words recur.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

TOKENIZER_FILE = "byte_bpe_50k.json"

# Bits of the byte classes that decide where a cut is certain.
SPACE, VISIBLE, HIGH, LETTER, STOP, WIDE_SPACE_LEAD = 1, 2, 4, 8, 16, 32
# Pieces remembered by a worker: only short ones recur often enough to be worth the memory.
CACHED_PIECES = 800_000
CACHED_PIECE_BYTES = 16
# Text bytes handled at a time, which bounds a task's memory whatever the size of its batches.
SLICE_BYTES = 4_000_000


def _byte_classes() -> np.ndarray:
    classes = np.zeros(256, np.uint8)
    classes[[0x20, 0x0A]] |= SPACE
    classes[0x21:0x7F] |= VISIBLE
    classes[0x80:] |= HIGH
    classes[0x41:0x5B] |= LETTER
    classes[0x61:0x7B] |= LETTER
    classes[[0x2E, 0x2C]] |= STOP
    # Lead bytes of the non-ASCII white-space characters (and of many others, which costs nothing).
    classes[[0xC2, 0xE1, 0xE2, 0xE3]] |= WIDE_SPACE_LEAD
    return classes


BYTE_CLASSES = _byte_classes()


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in a folder (by default the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def load_tokenizer(path: str):
    """The tokenizer without padding or truncation, encoding on the task's own thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array as one block, and each text's offsets in it."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = texts.cast(pa.large_string())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, wide.offset * 8)
    block = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return block[offsets[0] : offsets[-1]], offsets - offsets[0]


def certain_cuts(block: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start positions of the pieces of a block of texts, first pieces of texts included."""
    cls = BYTE_CLASSES[block]
    cut = np.zeros(len(block), bool)
    if len(block) > 1:
        before, here = cls[:-1], cls[1:]
        solid = (before & VISIBLE) > 0
        high = (before & HIGH) > 0
        # A high byte may end a wide white-space character, which would join the run of spaces.
        high[1:] &= (cls[:-2] & WIDE_SPACE_LEAD) == 0
        high[2:] &= (cls[:-3] & WIDE_SPACE_LEAD) == 0
        cut[1:] = ((here & SPACE) > 0) & (solid | high)
        cut[1:] |= ((here & STOP) > 0) & ((before & LETTER) > 0)
    starts = offsets[:-1]
    cut[starts[starts < offsets[1:]]] = True
    return np.flatnonzero(cut)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of at most `limit` text bytes, or of one longer text."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield texts.slice(at, end - at)
        at = end


def distinct_pieces(block: np.ndarray, cuts: np.ndarray) -> pa.DictionaryArray:
    """The pieces between cuts, each distinct one once in the dictionary."""
    bounds = pa.py_buffer(np.append(cuts, len(block)).astype(np.int64))
    pieces = [None, bounds, pa.py_buffer(block)]
    return pa.Array.from_buffers(pa.large_binary(), len(cuts), pieces).dictionary_encode()


def in_order(
    order: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pool: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Ids of pieces put one after the other, and the position where each piece starts and the last ends."""
    size = lengths[order]
    ends = np.cumsum(size)
    at = np.repeat(starts[order] - (ends - size), size)
    at += np.arange(len(at))
    return pool[at], np.concatenate([[0], ends])


class TextEncoder:
    """Encodes batches of whole texts, remembering the ids of recurring pieces."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.forget()

    def forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the offsets of each text's ids. Null is an empty text."""
        block, offsets = text_bytes(texts)
        cuts = certain_cuts(block, offsets)
        if not len(cuts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        coded = distinct_pieces(block, cuts)
        ids, ends = in_order(coded.indices.to_numpy(), *self._ids_of(coded.dictionary.to_pylist()))
        return ids, ends[np.searchsorted(cuts, offsets)]

    def _ids_of(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each distinct piece the start and length of its ids, and the ids they lie in."""
        if len(self.slots) > CACHED_PIECES:
            self.forget()
        known = self.slots.get
        slot = np.fromiter((known(p, -1) for p in pieces), np.int64, len(pieces))
        new = np.flatnonzero(slot < 0)
        # Short pieces first: they stay remembered, the others serve this batch only.
        short = np.fromiter((len(pieces[i]) <= CACHED_PIECE_BYTES for i in new), bool, len(new))
        new = np.concatenate([new[short], new[~short]])
        coded = self.tokenizer.encode_batch_fast(
            [pieces[i].decode("utf-8") for i in new], add_special_tokens=False
        )
        ids = [c.ids for c in coded]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum()))
        base = len(self.starts)
        starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(lengths) - lengths])
        lengths = np.concatenate([self.lengths, lengths])
        pool = np.concatenate([self.pool, flat])
        slot[new] = base + np.arange(len(new))
        kept = int(short.sum())
        self.slots.update(zip((pieces[i] for i in new[:kept]), range(base, base + kept)))
        self.starts, self.lengths = starts[: base + kept], lengths[: base + kept]
        self.pool = pool[: int((self.starts[-1] + self.lengths[-1]) if base + kept else 0)]
        return starts[slot], lengths[slot], pool


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def forget_pieces() -> None:
    """Free what this worker's encoders remember, some 200 MB after many texts.

    Spark gives the same Python processes to one step after another, also to those that encode nothing.
    """
    for known in _encoders.values():
        if known.slots:
            known.forget()
            pa.default_memory_pool().release_unused()


def id_type(path: str) -> np.dtype:
    """The smallest little-endian unsigned type that holds every id of the vocabulary."""
    return np.dtype("<u2" if encoder(path).tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


def crc32_of(ids: np.ndarray, crc: int = 0) -> int:
    """Unsigned crc32 of ids as little-endian unsigned 32-bit integers, carried on from crc."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes(), crc)


def encoded_documents(
    batch: pa.RecordBatch, path: str, end_id: int | None
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(doc_ids, ids, offsets) for slices of a batch with columns doc_id and text.

    end_id is appended to every document; null and empty texts then consist of it alone.
    """
    at = 0
    for texts in slices(batch.column("text")):
        ids, offsets = encoder(path).encode(texts)
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        yield batch.column("doc_id").slice(at, len(texts)), ids, offsets
        at += len(texts)
