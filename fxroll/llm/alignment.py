"""Align the tokens of a byte-level BPE with those of a sentencepiece model, text by text and corpus-wide.

Both tokenizers see a text with a space before it. Where a token of either ends at the same byte, the text can be
cut, and the tokens between two cuts form a group. The cuts are found by divide and conquer: a common end near an
interval's middle is located by bisecting one tokenizer's ends for the other's, then both halves are searched in the
same way, and an interval without a common end inside is a group. All intervals of one depth are searched at once.
Both tokenizers always cut before a space that follows a visible character. Texts are divided there to begin with, so
that a word which recurs is encoded and searched once.

Tokens that end together are linked. The links of the whole corpus are counted for every pair of ids, which gives a
dictionary from one vocabulary to the other.

Null and empty texts have no tokens. Neither do texts that either tokenizer cannot give back byte for byte. Rows
that repeat a doc_id are texts of their own. Further columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.llm import tokens
from fxroll.session import materialize

PIECE_FILE = "piece_bpe_32k.model"
# Text bytes aligned at a time; each takes some 30 bytes of memory for a moment.
SLICE_BYTES = 3_000_000
# Short pieces of text that a worker remembers; others are aligned again whenever they occur.
KNOWN_PIECES = 300_000
KNOWN_PIECE_BYTES = 24
# Pairs of ids broadcast at most (some 50 MB): those with the most links. Links of other pairs are shuffled.
BROADCAST_PAIRS = 1_000_000

ALIGNED_SCHEMA = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, groups string, "
    "pairs array<struct<a: int, b: int, links: int>>"
)


def byte_level_bytes(vocabulary: list[str]) -> pa.Array:
    """The bytes behind the entries of a byte-level vocabulary.

    Bytes that print are their own Latin-1 character there; the others are the characters from 256 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in own}
    byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}
    return pa.array([bytes(byte_of[c] for c in entry) for entry in vocabulary], pa.large_binary())


def piece_bytes(model) -> pa.Array:
    """The bytes behind the pieces of a sentencepiece model."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return pa.array(
        [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)],
        pa.large_binary(),
    )


class Side(NamedTuple):
    """Tokens of a batch of texts by one tokenizer."""

    ids: np.ndarray
    firsts: np.ndarray  # index of each text's first token, and the number of tokens
    ends: np.ndarray  # the byte after each token, counted over all texts


class Pieces(NamedTuple):
    """Aligned pieces of text. Pieces that a tokenizer does not give back have no tokens."""

    numbers: np.ndarray  # a row each: tokens of either side, groups, and whether both sides give the piece back
    groups: pa.Array  # as written, with a semicolon after each
    links: pa.Array  # lists of linked ids, a in the upper and b in the lower 32 bits

    def take(self, chosen: np.ndarray) -> Pieces:
        at = pa.array(chosen)
        return Pieces(self.numbers[chosen], self.groups.take(at), self.links.take(at))


def joined(parts: list[Pieces]) -> Pieces:
    numbers, groups, links = zip(*parts)
    return Pieces(np.concatenate(numbers), pa.concat_arrays(groups), pa.concat_arrays(links))


class Aligner:
    """Both tokenizers of a worker, the bytes of their tokens, and the pieces of text that it remembers."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor

        self.a = tokens.TextEncoder(byte_level)
        self.a.tokenizer.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        self.space = self.b.piece_to_id("▁")
        vocabulary = self.a.tokenizer
        self.a_bytes = byte_level_bytes([vocabulary.id_to_token(i) for i in range(vocabulary.get_vocab_size())])
        self.b_bytes = piece_bytes(self.b)
        # Decimal ids with what follows them: a token of the group, the group's other side, or the next group.
        size = max(len(self.a_bytes), len(self.b_bytes))
        self.written = pa.array([f"{i}{mark}" for i in range(size) for mark in ",|;"], pa.large_string())
        self.slots: dict[bytes, int] = {}
        self.known = self._align([])
        self.waiting: dict[bytes, int] = {}
        self.parts: list[Pieces] = []

    def _align(self, pieces: list[bytes]) -> Pieces:
        """Encode pieces, which start with a space, and cut them at their common ends."""
        texts = [p.decode() for p in pieces]
        # The sentencepiece model adds the first space itself, but not to an empty text.
        ids = [own or [self.space] for own in self.b.encode([t[1:] for t in texts], num_threads=1)]
        firsts = np.cumsum([0, *map(len, ids)])
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(firsts[-1]))
        coded = ((*self.a.encode(pa.array(texts, pa.string())), self.a_bytes), (flat, firsts, self.b_bytes))
        sound, sides = np.ones(len(pieces), bool), []
        for flat, firsts, table in coded:
            data, starts = tokens.text_bytes(table.take(pa.array(flat)).view(pa.large_string()))
            spelled, bounds = memoryview(np.ascontiguousarray(data)), starts[firsts].tolist()
            sound &= np.fromiter((spelled[x:y] == p for p, x, y in zip(pieces, bounds, bounds[1:])), bool, len(pieces))
            sides.append((flat.astype(np.int64), firsts, np.diff(starts)))
        a, b = (_only(sound, *side) for side in sides)
        a_cut, b_cut = common_ends(a, b)
        linked = np.flatnonzero(a_cut)
        bounds = np.searchsorted(linked, a.firsts)
        numbers = np.stack([np.diff(a.firsts), np.diff(b.firsts), np.diff(bounds), sound], axis=1)
        links = pa.array(a.ids[linked] << 32 | b.ids[b_cut])
        return Pieces(
            numbers, _written_groups(a, b, a_cut, b_cut, self.written), pa.LargeListArray.from_arrays(pa.array(bounds), links)
        )

    def pieces(self, distinct: list[bytes]) -> tuple[Pieces, np.ndarray]:
        """The aligned pieces, and where each of the distinct ones is among them."""
        known = self.slots.get
        slot = np.fromiter((known(p, -1) for p in distinct), np.int64, len(distinct))
        new = np.flatnonzero(slot < 0)
        added = [distinct[i] for i in new]
        fresh = self._align(added)
        found = joined([self.known.take(slot[slot >= 0]), fresh])
        place = np.empty(len(distinct), np.int64)
        place[slot >= 0] = np.arange(len(distinct) - len(new))
        place[new] = np.arange(len(distinct) - len(new), len(distinct))
        self._remember(added, fresh)
        return found, place

    def _remember(self, added: list[bytes], fresh: Pieces) -> None:
        """Keep short pieces, a good many at a time, since every addition copies what is known."""
        if len(self.slots) >= KNOWN_PIECES:
            return
        first = len(self.slots) + len(self.waiting)
        short = [i for i, p in enumerate(added) if len(p) <= KNOWN_PIECE_BYTES and p not in self.waiting]
        self.waiting.update(zip((added[i] for i in short), range(first, first + len(short))))
        self.parts.append(fresh.take(np.array(short, np.int64)))
        if len(self.waiting) > len(self.slots) // 4:
            self.known = joined([self.known, *self.parts])
            self.slots.update(self.waiting)
            self.waiting, self.parts = {}, []


def _only(sound: np.ndarray, ids: np.ndarray, firsts: np.ndarray, width: np.ndarray) -> Side:
    """The tokens of sound texts only."""
    kept = np.repeat(sound, np.diff(firsts))
    count = np.where(sound, np.diff(firsts), 0)
    return Side(ids[kept], np.concatenate([[0], np.cumsum(count)]), np.cumsum(width[kept]))


def common_ends(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """For the tokens of either side, which of them end where one of the other side ends."""
    a_cut, b_cut = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
    filled = np.diff(a.firsts) > 0
    # Intervals by their first and last tokens of either side. A text's last tokens end together.
    low, high = a.firsts[:-1][filled], a.firsts[1:][filled] - 1
    b_low, b_high = b.firsts[:-1][filled], b.firsts[1:][filled] - 1
    a_cut[high] = b_cut[b_high] = True
    while True:
        # One token on either side leaves nothing to cut.
        open_ = (low < high) & (b_low < b_high)
        low, high, b_low, b_high = low[open_], high[open_], b_low[open_], b_high[open_]
        if not len(low):
            return a_cut, b_cut
        at, b_at = _near_middle(a.ends, b.ends, low, high)
        found = at >= 0
        low, high, b_low, b_high, at, b_at = (x[found] for x in (low, high, b_low, b_high, at, b_at))
        a_cut[at] = b_cut[b_at] = True
        low, high = np.concatenate([low, at + 1]), np.concatenate([at, high])
        b_low, b_high = np.concatenate([b_low, b_at + 1]), np.concatenate([b_at, b_high])


def _near_middle(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A common end inside each interval of a, as positions in a and b: the first from the middle on, else the last
    before it. -1 if there is none."""
    at, b_at = np.full(len(low), -1), np.full(len(low), -1)
    middle = (low + high) // 2
    for side, step in (("left", 0), ("right", -1)):
        waiting = np.flatnonzero(at < 0)
        here = middle[waiting] + step
        while True:
            inside = (here >= low[waiting]) & (here < high[waiting])
            waiting, here = waiting[inside], here[inside]
            if not len(waiting):
                break
            # The nearest end of b in this direction, and from there the nearest of a.
            there = np.searchsorted(b, a[here], side) + step
            same = (there >= 0) & (b[there] == a[here])
            at[waiting[same]], b_at[waiting[same]] = here[same], there[same]
            waiting, there = waiting[~same & (there >= 0)], there[~same & (there >= 0)]
            here = np.searchsorted(a, b[there], side) + step
    return at, b_at


def _written_groups(a: Side, b: Side, a_cut: np.ndarray, b_cut: np.ndarray, written: pa.Array) -> pa.Array:
    """Every text's groups as a1,a2|b1;a3|b2,b3; with a semicolon after the last one, too."""
    a_ends, b_ends = np.flatnonzero(a_cut) + 1, np.flatnonzero(b_cut) + 1
    order = np.zeros(len(a.ids) + len(b.ids), np.int64)
    # A token comes after its own side's earlier tokens and those of the other side's groups before.
    a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
    order[np.arange(len(a.ids)) + np.concatenate([[0], b_ends])[a_group]] = a.ids * 3 + a_cut
    order[np.arange(len(b.ids)) + a_ends[b_group]] = b.ids * 3 + 2 * b_cut
    data, starts = tokens.text_bytes(written.take(pa.array(order)))
    bounds = [None, pa.py_buffer(starts[a.firsts + b.firsts]), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(a.firsts) - 1, bounds)


def _pairs(doc: np.ndarray, links: np.ndarray, docs: int) -> pa.Array:
    """Per text its distinct linked ids, and how often each pair is linked."""
    # One number for text and ids sorts fastest; ids stay below the vocabularies' sizes.
    a, b = links >> 32, links & 0xFFFFFFFF
    a_size, b_size = (int(ids.max(initial=0)) + 1 for ids in (a, b))
    links = np.sort((doc * a_size + a) * b_size + b)
    new = np.ones(len(links), bool)
    new[1:] = links[1:] != links[:-1]
    starts = np.flatnonzero(new)
    rest, b = np.divmod(links[starts], b_size)
    doc, a = np.divmod(rest, a_size)
    columns = (a, b, np.diff(np.append(starts, len(links))))
    ends = np.searchsorted(doc, np.arange(docs + 1)).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in columns], ["a", "b", "links"])
    return pa.ListArray.from_arrays(pa.array(ends), pairs)


_aligners: dict[tuple[str, str], Aligner] = {}


def _align(batches: Iterator[pa.RecordBatch], paths: tuple[str, str], keep_groups: bool) -> Iterator[pa.RecordBatch]:
    if paths not in _aligners:
        _aligners[paths] = Aligner(*paths)
    aligner = _aligners[paths]
    for batch in batches:
        done = 0
        for texts in tokens.slices(batch.column("text"), SLICE_BYTES):
            own = batch.slice(done, len(texts))
            done += len(texts)
            filled = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False)
            space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
            spaced = pc.if_else(filled, pc.binary_join_element_wise(space, texts.cast(pa.large_string()), nothing), nothing)
            numbers, groups, pairs = _align_texts(aligner, spaced)
            digests = [hashlib.sha256(g).hexdigest() if len(g) else "" for g in groups]
            yield pa.record_batch(
                [
                    own.column("row"), own.column("doc_id"), *(pa.array(n) for n in numbers.T), pa.array(digests, pa.string()),
                    pa.array([str(g, "ascii") for g in groups] if keep_groups else [None] * len(groups), pa.string()), pairs,
                ],
                names=["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "groups", "pairs"],
            )


def _align_texts(aligner: Aligner, texts: pa.Array) -> tuple[np.ndarray, list[memoryview], pa.Array]:
    """For texts that start with a space or are empty: counts of tokens and groups, the groups, and the linked pairs."""
    block, offsets = tokens.text_bytes(texts)
    cuts = tokens.certain_cuts(block, offsets)
    cuts = cuts[block[cuts] == 0x20]
    firsts = np.searchsorted(cuts, offsets)
    if not len(cuts):
        return np.zeros((len(texts), 3), np.int64), [memoryview(b"")] * len(texts), _pairs(cuts, cuts, len(texts))
    coded = tokens.distinct_pieces(block, cuts)
    found, place = aligner.pieces(coded.dictionary.to_pylist())
    order = place[coded.indices.to_numpy()]
    # A text with a piece that cannot be given back has no tokens at all.
    doc = np.repeat(np.arange(len(texts)), np.diff(firsts))
    sound = np.ones(len(texts), bool)
    sound[doc[found.numbers[order, 3] == 0]] = False
    order, doc = order[sound[doc]], doc[sound[doc]]
    firsts = np.searchsorted(doc, np.arange(len(texts) + 1))
    totals = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(found.numbers[order, :3], axis=0)])
    data, starts = tokens.text_bytes(found.groups.take(pa.array(order)))
    view, bounds = memoryview(np.ascontiguousarray(data)), starts[firsts].tolist()
    link_starts = found.links.offsets.to_numpy()
    links, _ = tokens.in_order(order, link_starts[:-1], np.diff(link_starts), found.links.values.to_numpy())
    pairs = _pairs(np.repeat(doc, found.numbers[order, 2]), links, len(texts))
    return np.diff(totals[firsts], axis=0), [view[x : max(x, y - 1)] for x, y in zip(bounds, bounds[1:])], pairs


def align_documents(documents: DataFrame, byte_level: str, pieces: str, keep_groups: bool = True) -> DataFrame:
    """Align every text of documents (doc_id, text).

    One row per text: row (tells texts apart), doc_id, the tokens of either side, the number of groups, the groups as
    `a1,a2|b1;a3|b2,b3` (null unless keep_groups) with their SHA-256, and pairs, its linked ids with their links.
    """
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )
    return rows.mapInArrow(lambda batches: _align(batches, (byte_level, pieces), keep_groups), ALIGNED_SCHEMA)


def _exploded(aligned: DataFrame) -> DataFrame:
    return aligned.select("row", F.explode("pairs").alias("pair")).select("row", "pair.a", "pair.b", "pair.links")


def linked_tokens(aligned: DataFrame) -> DataFrame:
    """How often the corpus links each pair of ids: a, b, count, and best: whether no other a has more for this b."""
    counts = _exploded(aligned).groupBy("a", "b").agg(F.sum("links").alias("count"))
    counts = materialize(counts, "linked-tokens")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def link_quality(aligned: DataFrame, linked: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Per row of aligned with links: n_best, links that are the best for their b, and count_sum over all links.

    Both arguments are read more than once and should be saved tables.
    """
    links = _exploded(aligned)
    if linked.count() <= broadcast_pairs:
        known = links.join(F.broadcast(linked), ["a", "b"])
    else:
        common = materialize(linked.orderBy(F.desc("count"), "a", "b").limit(broadcast_pairs), "common-pairs")
        rare = links.join(F.broadcast(common), ["a", "b"], "left_anti")
        known = links.join(F.broadcast(common), ["a", "b"]).unionByName(rare.join(linked, ["a", "b"]))
    return known.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("count")).alias("count_sum"),
    )


def aligned_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the documents table; how well each text's links agree with those of all texts."""
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    folder = os.path.dirname(tokens.tokenizer_path())
    aligned = materialize(
        align_documents(documents, tokens.tokenizer_path(), os.path.join(folder, PIECE_FILE), keep_groups=False), "aligned"
    )
    quality = link_quality(aligned, materialize(linked_tokens(aligned), "token-links"))
    return aligned.join(quality, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )
