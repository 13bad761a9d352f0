"""Pack tokenized documents into as few training sequences as possible, cutting only those that fit into none.

All that matters for packing is how many pieces have each length, so the problem is solved on the histogram of
lengths, whose size does not grow with the corpus. A sequence's contents are a configuration of lengths. The linear
program over configurations is solved by multiplicative weights: a length's price falls as more of its supply is
covered, and a knapsack over all sequence fillings finds the configurations worth most at these prices. The solution
is rounded down to whole sequences, the program is solved again for what is left, and best fit takes the rest. Short
lengths stay out of the program: best fit closes the last gaps with them.

The pieces of each length are numbered across the corpus, and their numbers say which sequence takes them, so placing
them needs no task to see more than its own pieces.

Null and empty texts are documents of the end id alone. Rows that repeat a doc_id are packed as documents of their
own. Further columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxroll.llm import tokens
from fxroll.session import materialize

SEQUENCE_LENGTH = 2048
END_ID = 0
# Lengths up to this share of a sequence are left to best fit.
SHORT = 1 / 8
# Of its supply, how much of a length is covered in each of the program's phases, and how fast its price falls then.
PHASES = 2
PRICE_FALL = 0.003
# A configuration may be worth less than the best by as much as so many tokens.
SLACK = 1.0
# Times that the program is solved; later solutions cover ever fewer pieces.
SOLUTIONS = 4

PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, doc_tokens long, ids binary, task int, number long"
)
SLOTS_SCHEMA = "slot_length long, first long, end long, copies long, sequence long, at long"


def fillings(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The most that pieces of these (ascending) sizes are worth in a sequence of every length up to the capacity."""
    worth = np.zeros(capacity + 1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), "right").tolist()
    for room in range(int(sizes[0]), capacity + 1):
        k = fitting[room]
        worth[room] = max(worth[room - 1], (worth[room - sizes[:k]] + prices[:k]).max())
    return worth


def fractional_packing(sizes: np.ndarray, supply: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Full configurations and how often each is used; no length is used beyond its supply."""
    covered, used = np.zeros(len(sizes)), defaultdict(float)
    for phase in range(1, PHASES + 1):
        due = phase / PHASES
        own = np.flatnonzero(covered < due)
        if not len(own):
            continue
        size, stock, share = sizes[own], supply[own], covered[own]
        prices = size * np.exp(-PRICE_FALL * (share - share.mean()))
        worth = fillings(size, prices, capacity)
        fitting = np.searchsorted(size, np.arange(capacity + 1), "right").tolist()
        for leader in range(len(size) - 1, -1, -1):
            while share[leader] < due:
                room = capacity - int(size[leader])
                chosen, slack = [leader], SLACK - (worth[capacity] - prices[leader] - worth[room])
                while room and slack >= 0:
                    k = fitting[room]
                    loss = worth[room] - worth[room - size[:k]] - prices[:k]
                    open_ = np.flatnonzero((loss <= slack) & (share[:k] < due))
                    if not len(open_):
                        break
                    # Of pieces worth about the same, one whose length is covered least.
                    item = int(open_[share[open_].argmin()])
                    chosen.append(item)
                    slack -= loss[item]
                    room -= int(size[item])
                if room > SLACK:
                    break
                kinds, copies = np.unique(chosen, return_counts=True)
                times = ((due - share[kinds]) * stock[kinds] / copies).min()
                used[tuple(size[chosen].tolist())] += times
                share[kinds] += copies * times / stock[kinds]
                share[kinds[(due - share[kinds]) * stock[kinds] < 1e-6]] = due
        covered[own] = share
    return used


def best_fit(left: Counter[int], sequences: Counter[tuple[int, ...]], capacity: int) -> Counter[tuple[int, ...]]:
    """Add the pieces left, longest first, each to the fullest sequence with room. Equal sequences are filled together."""
    by_room = defaultdict(Counter)
    for contents, count in sequences.items():
        by_room[capacity - sum(contents)][contents] += count
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            room = next((r for r in range(length, capacity + 1) if by_room.get(r)), None)
            if room is None:
                # New sequences, each filled with as many of these pieces as fit before the next is begun.
                each = min(count, capacity // length)
                by_room[capacity - each * length][(length,) * each] += count // each
                count %= each
                continue
            contents, free = by_room[room].popitem()
            taken = min(count, free)
            count -= taken
            by_room[room - length][contents + (length,)] += taken
            if free > taken:
                by_room[room][contents] += free - taken
    return sum(by_room.values(), Counter())


def packing_plan(histogram: dict[int, int], capacity: int) -> Counter[tuple[int, ...]]:
    """How many sequences to fill with which lengths, for so many pieces of each length."""
    left, sequences = Counter(histogram), Counter()
    if left[capacity]:
        sequences[capacity,] = left.pop(capacity)
    for _ in range(SOLUTIONS):
        sizes = np.array(sorted(s for s in left if s > SHORT * capacity and left[s]), np.int64)
        if not len(sizes):
            break
        used = fractional_packing(sizes, np.array([left[s] for s in sizes.tolist()], float), capacity)
        for contents, times in used.items():
            if times >= 1:
                sequences[contents] += int(times)
                for length in contents:
                    left[length] -= int(times)
    return best_fit(+left, sequences, capacity)


def slots(plan: Counter[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Where the pieces of each length go: the numbers from first to end fill `copies` places, from offset `at` on, in
    each of the sequences that start with `sequence`."""
    found, taken, sequence = [], Counter(), 0
    for contents, count in sorted(plan.items()):
        at = 0
        for length, copies in sorted(Counter(contents).items()):
            found.append((length, taken[length], taken[length] + copies * count, copies, sequence, at))
            taken[length] += copies * count
            at += copies * length
        sequence += count
    return found


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int) -> Iterator[pa.RecordBatch]:
    """Encode documents and cut the long ones; number the task's pieces of each length."""
    kind, task, seen = tokens.id_type(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
    for batch in batches:
        for doc_ids, ids, offsets in tokens.encoded_documents(batch, tokenizer, END_ID):
            sizes = np.diff(offsets)
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = (sizes[doc] - 1) % capacity + 1
            start = np.where(piece > 0, first + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, first)
            # A piece's number is its rank among those of its length.
            order = np.argsort(length, kind="stable")
            count = np.bincount(length, minlength=capacity + 1)
            number = np.empty(len(length), np.int64)
            number[order] = np.arange(len(length)) - np.repeat(np.cumsum(count) - count, count) + seen[length[order]]
            seen += count
            narrow = ids.astype(kind)
            views = [(a, a + n) for a, n in zip((offsets[doc] + start).tolist(), length.tolist())]
            yield pa.record_batch(
                [
                    doc_ids.take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                    pa.array([tokens.crc32_of(ids[a:b]) for a, b in views], pa.int64()), pa.array(sizes[doc]),
                    pa.array([narrow[a:b].tobytes() for a, b in views], pa.binary()),
                    pa.array(np.full(len(doc), task, np.int32)), pa.array(number),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "doc_tokens", "ids", "task", "number"],
            )


def pack_best_fit(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most `length` ids.

    One row per piece: doc_id, its number, start and length in the document, ids_crc32, doc_tokens (ids of the
    document), ids (little-endian, 16 bits each if the vocabulary fits), sequence_id and offset. Only documents longer
    than a sequence are cut; of their pieces the first may be shorter.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = materialize(rows.mapInArrow(lambda batches: _pieces(batches, tokenizer, length), PIECES_SCHEMA), "pieces")
    counts = materialize(pieces.groupBy("length", "task").count(), "piece-counts")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    # The plan has a few rows per length and configuration, however many pieces there are.
    plan = documents.sparkSession.createDataFrame(slots(packing_plan(histogram, length)), SLOTS_SCHEMA)
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    numbered = pieces.join(counts.select("length", "task", before.alias("before")), ["length", "task"]).withColumn(
        "number", F.col("number") + F.col("before")
    )
    own = F.col("number") - F.col("first")
    return numbered.join(
        F.broadcast(plan), F.expr("length = slot_length AND number >= first AND number < end")
    ).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "doc_tokens", "ids",
        (F.col("sequence") + F.floor(own / F.col("copies"))).alias("sequence_id"),
        (F.col("at") + own % F.col("copies") * F.col("length")).alias("offset"),
    )


def best_fit_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the documents table; where each piece of a document lies, without its ids."""
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return pack_best_fit(documents, tokens.tokenizer_path()).drop("ids", "doc_tokens")
