"""Pack tokenized documents into fixed-length training sequences with little padding.

Documents are cut into full sequences and one remainder. Remainders are dealt out at random and
packed group by group with first-fit decreasing: longest first, each into the first sequence that
still has room, which a tournament tree over the free room finds in logarithmic time.

Null and empty texts are documents of the end id alone. Rows that repeat a doc_id are packed as
documents of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.llm import tokens

SEQUENCE_LENGTH = 1024
END_ID = 0
# Pieces packed together; a larger group pads less and needs more memory (its ids stay below 40 MB).
GROUP_PIECES = 20_000

PIECE_FIELDS = [
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("ids", pa.binary()),
]
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"


class TournamentTree:
    """Free room of bins; every node holds the most room below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put size into the first bin with room for it: the bin, and its room before."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        found, before = node - self.leaves, room[node]
        room[node] = before - size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
        return found, before


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each item its bin and its offset there. No item is longer than the capacity."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree = TournamentTree(len(lengths), capacity)
    for item in np.argsort(-lengths, kind="stable").tolist():
        bins[item], before = tree.place(int(lengths[item]))
        offsets[item] = capacity - before
    return bins, offsets


def _cut_documents(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int) -> Iterator[pa.RecordBatch]:
    kind = tokens.id_type(tokenizer)
    for batch in batches:
        for doc_ids, ids, offsets in tokens.encoded_documents(batch, tokenizer, END_ID):
            sizes = np.diff(offsets)
            pieces = -(-sizes // length)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
            at = offsets[doc] + start
            size = np.minimum(length, sizes[doc] - start)
            narrow = ids.astype(kind)
            views = [(a, a + n) for a, n in zip(at.tolist(), size.tolist())]
            yield pa.record_batch(
                [
                    doc_ids.take(pa.array(doc)), pa.array(start), pa.array(size),
                    pa.array([tokens.crc32_of(ids[a:b]) for a, b in views], pa.int64()), pa.array(sizes[doc]),
                    pa.array([narrow[a:b].tobytes() for a, b in views], pa.binary()),
                ],
                schema=pa.schema(PIECE_FIELDS),
            )


def _pack_groups(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Pack a partition's pieces, GROUP_PIECES at a time."""
    sequence = TaskContext.get().partitionId() << 40

    def pack(group: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal sequence
        lengths = np.concatenate([b.column("length").to_numpy() for b in group])
        bins, offsets = first_fit_decreasing(lengths, length)
        at = 0
        for b in group:
            own = slice(at, at + len(b))
            at += len(b)
            yield pa.record_batch(
                [*b.columns, pa.array(sequence + bins[own]), pa.array(offsets[own])],
                names=[*b.schema.names, "sequence_id", "offset"],
            )
        sequence += int(bins.max()) + 1

    group, held = [], 0
    for batch in batches:
        for at in range(0, len(batch), GROUP_PIECES):
            part = batch.slice(at, GROUP_PIECES)
            if held and held + len(part) > GROUP_PIECES:
                yield from pack(group)
                group, held = [], 0
            group.append(part)
            held += len(part)
    if held:
        yield from pack(group)


def pack_documents(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most `length` ids.

    One row per piece of a document: doc_id, start and length in the document's ids, ids_crc32,
    doc_tokens (ids of the document), ids (little-endian, 16 bits each if the vocabulary fits), the
    sequence that holds the piece and its offset there. Offsets leave no gaps.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = rows.mapInArrow(lambda batches: _cut_documents(batches, tokenizer, length), PIECE_SCHEMA)
    # The hash deals pieces out at random, yet gives a task that is run again the same pieces; the
    # order makes their packing the same, too.
    return (
        pieces.repartition(F.xxhash64("doc_id", "start", "ids_crc32"))
        .sortWithinPartitions("ids_crc32", "doc_id", "start")
        .mapInArrow(lambda batches: _pack_groups(batches, length), PACKED_SCHEMA)
    )


def packed_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the documents table; return where each piece of a document lies, without its ids."""
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return pack_documents(documents, tokens.tokenizer_path()).drop("ids")
