"""BPE encoding and decoding that encodes passages shared by documents once.

A rolling hash of the last bytes cuts texts into chunks whose borders depend on the content alone, so
a passage copied into another text gives the same chunks there, wherever it stands. Each distinct
chunk is encoded once. An encoding of a chunk alone can differ from that of the whole text near the
chunk's ends; there the text is encoded again, over a stretch that grows on both sides until it ends
where the encodings must agree (see tokens.certain_cuts), through neighbouring chunks if necessary.
The result equals the tokenizers library's encoding of the whole text.

Null and empty texts have no ids and decode to an empty text. Rows are kept as they are, repeated or not.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.llm import tokens

# A border follows where the top bits of the hash are zero: every 512 bytes on average.
BORDER_SHIFT = 32 - 9
# Values of the 256 bytes in the rolling hash: a fixed multiplicative scramble.
BYTE_VALUES = ((np.arange(1, 257, dtype=np.uint64) * 0x9E3779B97F4A7C15) >> np.uint64(29)).astype(np.uint32)
# Text of chunks that a worker remembers from batch to batch.
REMEMBERED_BYTES = 24_000_000

SCHEMA = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])


def chunk_borders(block: np.ndarray) -> np.ndarray:
    """Positions at which the hash of the 16 bytes before asks for a border."""
    rolling = BYTE_VALUES[block]
    for width in (1, 2, 4, 8):
        older = rolling[:-width] << np.uint32(width)
        rolling[width:] += older
    return np.flatnonzero(rolling >> np.uint32(BORDER_SHIFT) == 0) + 1


def segments(block: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the segments to encode: insides of chunks, and the stretches that join them."""
    cuts = tokens.certain_cuts(block, offsets)
    if not len(cuts):
        return cuts
    borders = chunk_borders(block)
    # A join runs from the last certain cut before the border to the first one after it. The latter
    # lies three bytes on at least, so that it depends on the bytes of its own chunk only.
    before = cuts[np.maximum(np.searchsorted(cuts, borders, side="right") - 1, 0)]
    after = np.searchsorted(cuts, borders + 3)
    after = cuts[after[after < len(cuts)]]
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    return np.unique(np.concatenate([starts, before, after]))


class ChunkEncoder:
    """Encodes batches of texts by their chunks and remembers the chunks."""

    def __init__(self, path: str):
        self.text = tokens.encoder(path)
        self.known: dict[bytes, np.ndarray] = {}
        self.held = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the offsets of each text's ids."""
        block, offsets = tokens.text_bytes(texts)
        cuts = segments(block, offsets)
        if not len(cuts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        coded = tokens.distinct_pieces(block, cuts)
        chunks = coded.dictionary.to_pylist()
        new = [c for c in chunks if c not in self.known]
        if self.held > REMEMBERED_BYTES:
            self.known, self.held, new = {}, 0, chunks
        if new:
            ids, ends = self.text.encode(pa.array(new, pa.binary()).cast(pa.string()))
            self.known.update(zip(new, np.split(ids, ends[1:-1])))
            self.held += sum(map(len, new))
        parts = [self.known[c] for c in chunks]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        order = coded.indices.to_numpy()
        ids, ends = tokens.in_order(order, np.cumsum(lengths) - lengths, lengths, np.concatenate(parts))
        return ids, ends[np.searchsorted(cuts, offsets)]


_encoders: dict[str, ChunkEncoder] = {}


def _round_trip(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoders.setdefault(path, ChunkEncoder(path))
    for batch in batches:
        at = 0
        for texts in tokens.slices(batch.column("text")):
            ids, offsets = encoder.encode(texts)
            documents = np.split(ids.astype("<u4"), offsets[1:-1])
            decoded = [encoder.text.tokenizer.decode(d.tolist(), skip_special_tokens=False) for d in documents]
            yield pa.record_batch(
                [
                    batch.column("doc_id").slice(at, len(texts)),
                    pa.array([d.tobytes() for d in documents], pa.binary()), pa.array(decoded, pa.string()),
                ],
                schema=SCHEMA,
            )
            at += len(texts)


def encode_and_decode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode all documents (doc_id, text): doc_id, ids (little-endian 32-bit integers), decoded text."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: _round_trip(batches, tokenizer), "doc_id long, ids binary, decoded string")


def bpe_round_trip_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode the documents table; return token counts and digests of ids and decoded texts."""
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return encode_and_decode(documents, tokens.tokenizer_path()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
