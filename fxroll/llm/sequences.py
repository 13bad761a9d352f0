"""Training sequences in Arrow stream files, for zero-copy random access.

Documents are tokenized in doc_id order and laid end to end; the resulting run of ids is cut into
sequences of equal length. Each Spark task writes one shard of two Arrow stream files:

* tokens-NNNNN.arrow: record batches of fixed-size lists `ids` and `mask`. Sequence i of a shard is
  row i % BATCH_SEQUENCES of batch i // BATCH_SEQUENCES, so a memory-mapped reader reaches it without
  copying or decoding. The mask is false on the padding that ends a shard.
* documents-NNNNN.arrow: doc_id, start (position of its first id in the shard) and n_tokens.

Null and empty texts are documents of the end id alone; documents with the same or a null doc_id are
all kept. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.llm import tokens
from fxroll.session import new_output_dir

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
END_ID = 0

SHARD_SCHEMA = "shard int, documents long, tokens long"
DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
DIGEST_SCHEMA = pa.schema([*DOCUMENT_SCHEMA, ("ids_crc32", pa.int64())])


class _StreamFile:
    """An Arrow stream file that appears under its name only when complete.

    A task that is run again, or twice at once, writes the same rows under another temporary name.
    """

    def __init__(self, folder: str, name: str, schema: pa.Schema):
        self.fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        self.path = f"{root}/{name}"
        self.partial = f"{self.path}.{uuid.uuid4().hex}.partial"
        self.sink = self.fs.open_output_stream(self.partial)
        self.writer = pa.ipc.new_stream(self.sink, schema)

    def close(self) -> None:
        self.writer.close()
        self.sink.close()
        self.fs.move(self.partial, self.path)


def _fixed_lists(values: pa.Array, length: int) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(values, length)


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, length: int
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    kind = tokens.id_type(tokenizer)
    schema = pa.schema([
        ("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length)),
    ])
    sequences = _StreamFile(folder, f"tokens-{shard:05d}.arrow", schema)
    documents = _StreamFile(folder, f"documents-{shard:05d}.arrow", DOCUMENT_SCHEMA)
    full = length * BATCH_SEQUENCES
    waiting, held, total, count = [], 0, 0, 0

    def write(ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        lists = [_fixed_lists(pa.array(x), length) for x in (ids, mask)]
        sequences.writer.write_batch(pa.record_batch(lists, schema=schema))

    for batch in batches:
        for doc_ids, ids, offsets in tokens.encoded_documents(batch, tokenizer, END_ID):
            rows = [doc_ids, pa.array(total + offsets[:-1]), pa.array(np.diff(offsets))]
            documents.writer.write_batch(pa.record_batch(rows, schema=DOCUMENT_SCHEMA))
            waiting.append(ids.astype(kind))
            held, total, count = held + len(ids), total + len(ids), count + len(doc_ids)
            if held >= full:
                run = np.concatenate(waiting)
                for at in range(0, held - full + 1, full):
                    write(run[at : at + full], full)
                waiting, held = [run[held - held % full :]], held % full
    if held:
        write(np.pad(np.concatenate(waiting), (0, -held % length)), held)
    sequences.close()
    documents.close()
    columns = [pa.array([shard], pa.int32()), pa.array([count]), pa.array([total])]
    yield pa.record_batch(columns, names=["shard", "documents", "tokens"])


def write_sequences(
    documents: DataFrame, folder: str, tokenizer: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Write the sequences of all documents (doc_id, text) into folder; return its shards.

    One row per shard: shard, documents, tokens and first_token, the number of ids in the shards
    before it. The folder must be one that every executor can reach.
    """
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    fs.create_dir(root, recursive=True)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The text's hash splits a run of rows that share one doc_id.
    keys = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    written = (
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(lambda batches: _write_shard(batches, folder, tokenizer, length), SHARD_SCHEMA)
        .collect()  # one row per shard
    )
    shards, before = [], 0
    for row in sorted(written):
        shards.append((*row, before))
        before += row.tokens
    return documents.sparkSession.createDataFrame(shards, f"{SHARD_SCHEMA}, first_token long")


class ShardReader:
    """Random access to the sequences of one shard."""

    def __init__(self, folder: str, shard: int):
        self.fs, self.root = pyarrow.fs.FileSystem.from_uri(folder)
        self.documents = self._open(f"documents-{shard:05d}.arrow")
        self.batches = self._open(f"tokens-{shard:05d}.arrow").to_batches()
        self.length = self.batches[0].schema.field("ids").type.list_size if self.batches else 0

    def _open(self, name: str) -> pa.Table:
        path = f"{self.root}/{name}"
        local = isinstance(self.fs, pyarrow.fs.LocalFileSystem)
        return pa.ipc.open_stream(pa.memory_map(path) if local else self.fs.open_input_file(path)).read_all()

    def sequence(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence; the ids are a view of the file."""
        batch, row = self.batches[index // BATCH_SEQUENCES], index % BATCH_SEQUENCES
        return (
            batch.column("ids")[row].values.to_numpy(),
            batch.column("mask")[row].values.to_numpy(zero_copy_only=False),
        )

    def runs(self, start: int, size: int) -> Iterator[np.ndarray]:
        """The ids from start on, as views of the batches that hold them."""
        full = self.length * BATCH_SEQUENCES
        while size > 0:
            values = self.batches[start // full].column("ids").flatten().to_numpy()
            run = values[start % full : start % full + size]
            yield run
            start, size = start + len(run), size - len(run)


def _digest_shards(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            reader = ShardReader(folder, row["shard"])
            for part in reader.documents.to_batches():
                starts, sizes = part.column("start").to_numpy(), part.column("n_tokens").to_numpy()
                crcs = np.zeros(len(part), np.int64)
                for i, (start, size) in enumerate(zip(starts.tolist(), sizes.tolist())):
                    crc = 0
                    for run in reader.runs(start, size):
                        crc = tokens.crc32_of(run, crc)
                    crcs[i] = crc
                columns = [part.column("doc_id"), pa.array(starts + row["first_token"]), part.column("n_tokens")]
                yield pa.record_batch([*columns, pa.array(crcs)], schema=DIGEST_SCHEMA)


def read_digests(shards: DataFrame, folder: str) -> DataFrame:
    """Per document, read from the files: doc_id, start among all ids, n_tokens, ids_crc32."""
    count = max(1, shards.count())
    return shards.repartition(count).mapInArrow(
        lambda batches: _digest_shards(batches, folder),
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def token_sequences_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents table as training sequences; return each document's place and checksum."""
    folder = new_output_dir(spark, "token-sequences")
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return read_digests(write_sequences(documents, folder, tokens.tokenizer_path()), folder)
