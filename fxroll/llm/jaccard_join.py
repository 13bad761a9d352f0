"""Join of documents whose sets of word shingles are nearly the same, by T-occurrence search.

Two sets with a Jaccard similarity of 0.8 share at least 80 % of either. So if a set's shingles are
looked up in an inverted index, a partner occurs in at least that many of the lists. As in DivideSkip,
the lists are divided: a partner must occur in one of the short lists even if it is in all the long
ones. Short lists (the rarest shingles of each set, one fifth and one) are merged by a shuffle; long
lists are not merged but probed, by binary search for each candidate found. Every set has its lists in the
same order, rarest first, so where two sets first meet tells in how many lists they can still meet: pairs
that cannot reach the needed number are not made.

Pairs within a group of copies are not all made. Equal sets are joined as one. In every list, a few
leaders are compared with the rest and then leave it; lists whose sets are connected already are
done. What remains is compared with ever more leaders per round until nothing is left, so no link
between components is missed, while a large group of near copies takes one or two rounds.

Null and empty texts, and texts without words, have no shingles and are linked with nothing. Rows that
repeat a doc_id are documents of their own with the same id. An empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxroll.llm.components import connected_components
from fxroll.llm.shingles import SLICE_BYTES, hashed_words, mixed, shingle_hashes
from fxroll.llm.tokens import forget_pieces, slices
from fxroll.session import discard, materialize, small_batches

# Similarity in per cent.
SIMILARITY = 80
# Shingles found in at least so many documents count as frequent: their lists are the long ones.
FREQUENT_COPIES = 24
# Frequent shingles known to every task at most (16 MB); the most frequent ones, if there are more.
FREQUENT = 1_000_000
# Rows of ids broadcast at most (16 MB).
BROADCAST_IDS = 1_000_000
# The shingles of a set are counted in equal parts of the hash range, at most so many a part on average.
# Two sets share at most the smaller count of each part, which rules out most pairs without reading their
# sets. With more shingles a part, long sets that share nothing would seem alike.
PART_SHINGLES = 4


def document_sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of a batch, and the sorted distinct shingle hashes of every text in them."""
    forget_pieces()
    at = 0
    for texts in slices(batch.column("text"), SLICE_BYTES):
        words = hashed_words(texts)
        bounds = words.firsts.tolist()
        sets = [np.unique(shingle_hashes(words.hashes[a:b])) for a, b in zip(bounds, bounds[1:])]
        yield batch.slice(at, len(texts)), sets
        at += len(texts)


def _long(values: np.ndarray) -> np.ndarray:
    return np.asarray(values, np.uint64).view(np.int64)


def _rarest(own: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The shingles of a set with the shortest lists: as many as a similar set can be without, and one."""
    count = np.zeros(len(own), np.int64)
    if len(frequent):
        at = np.searchsorted(frequent["shingle"], own).clip(max=len(frequent) - 1)
        count = np.where(frequent["shingle"][at] == own, frequent["count"][at], 0)
    least = -(-SIMILARITY * len(own) // 100)
    return own[np.argsort(count, kind="stable")[: len(own) - least + 1]] if len(own) else own


def _part_counts(own: np.ndarray) -> bytes:
    """Shingles in each part of the hash range, after a byte that tells the width of a count."""
    bits = max(1, (len(own) // PART_SHINGLES).bit_length())
    counts = np.bincount((own >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    width = 1 if counts.max() <= 0xFF else 4
    return bytes([width]) + counts.astype(f"u{width}").tobytes()


def _most_in_both(one: pa.BinaryScalar, other: pa.BinaryScalar) -> tuple[int, int]:
    """From the part counts of two sets: how many shingles they share at most, and their sizes' sum."""
    x, y = (np.frombuffer(c, f"u{c[0]}", offset=1).astype(np.int64) for c in (one.as_py(), other.as_py()))
    if len(x) < len(y):
        x, y = y, x
    x = x.reshape(len(y), -1).sum(axis=1)
    return int(np.minimum(x, y).sum()), int(x.sum() + y.sum())


def _rare_shingles(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per document: the number of its shingles, a hash of the set, and those with short lists."""
    for batch in batches:
        for part, sets in document_sets(batch):
            rare = [_rarest(own, frequent) for own in sets]
            sizes = np.array([len(own) for own in sets], np.int64)
            digests = [np.bitwise_xor.reduce(mixed(own + np.uint64(len(own)))) for own in sets]
            ends = pa.array(np.cumsum([0, *map(len, rare)]), pa.int32())
            columns = [
                part.column("doc_id"), part.column("key"), pa.array(sizes), pa.array(_long(digests)),
                pa.ListArray.from_arrays(ends, pa.array(_long(np.concatenate(rare)))),
                pa.array([_part_counts(own) for own in sets], pa.binary()),
            ]
            yield pa.record_batch(columns, names=["doc_id", "key", "n_shingles", "set_id", "rare", "counts"])


def _all_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, sets in document_sets(batch):
            yield pa.record_batch([pa.array(_long(np.concatenate(sets)))], names=["shingle"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, sets in document_sets(batch):
            held = pa.array([own.tobytes() for own in sets], pa.binary())
            yield pa.record_batch([part.column("set_id"), held], names=["set_id", "shingles"])


def _frequent_shingles(texts: DataFrame) -> np.ndarray:
    """Shingles that many of all documents have, sorted, with their counts."""
    # Saved, so that the files of this large shuffle are gone before the join starts.
    counted = materialize(
        texts.select("text").mapInArrow(_all_shingles, "shingle long")
        .groupBy("shingle").count().filter(F.col("count") >= FREQUENT_COPIES),
        "frequent-shingles",
    )
    found = counted.orderBy(F.desc("count"), "shingle").limit(FREQUENT).toArrow()
    discard(counted)
    pairs = np.empty(len(found), [("shingle", np.uint64), ("count", np.int64)])
    pairs["shingle"] = found.column("shingle").to_numpy().view(np.uint64)
    pairs["count"] = found.column("count").to_numpy()
    return np.sort(pairs, order="shingle")


def _in_both(one: np.ndarray, other: np.ndarray) -> int:
    """Shingles in both sorted sets: probes the longer one for each shingle of the shorter."""
    if len(one) > len(other):
        one, other = other, one
    return int((other[np.searchsorted(other, one).clip(max=len(other) - 1)] == one).sum())


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets are similar enough."""
    for batch in batches:
        links = []
        for one, other in zip(batch.column("one"), batch.column("other")):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
            both = _in_both(x, y)
            links.append(100 * both >= SIMILARITY * (len(x) + len(y) - both))
        yield pa.record_batch([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(links, pa.bool_()))


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that their counts do not rule out."""
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("one"), batch.column("other")):
            most, total = _most_in_both(one, other)
            keep.append(100 * most >= SIMILARITY * (total - most))
        columns = [batch.column(c) for c in ("a", "b", "a_key", "b_key")]
        yield pa.record_batch(columns, names=["a", "b", "a_key", "b_key"]).filter(pa.array(keep, pa.bool_()))


def _if_few(rows: DataFrame) -> DataFrame:
    """Ask for a broadcast of rows of ids if they are few enough; otherwise a join shuffles them."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_IDS else rows


def _compare(pairs: DataFrame, listed: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of set_ids whose sets are similar.

    listed has the counts of every set and the key of a document that has it; the texts of those whose
    counts allow for a link are read again.
    """
    def side(name: str, counts: str) -> DataFrame:
        return listed.select(F.col("set_id").alias(name), F.col("key").alias(f"{name}_key"), F.col("counts").alias(counts))

    possible = materialize(
        pairs.join(side("a", "one"), "a").join(side("b", "other"), "b")
        .mapInArrow(_possible, "a long, b long, a_key long, b_key long"),
        "possible-links",
    )
    needed = possible.select(F.col("a").alias("set_id"), F.col("a_key").alias("key")).union(possible.select("b", "b_key")).distinct()
    needed = materialize(needed, "sets-to-compare")
    chosen = texts.join(_if_few(needed), "key").select("set_id", "text")
    sets = materialize(chosen.mapInArrow(_full_sets, "set_id long, shingles binary"), "full-sets")
    one = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("other"))
    found = materialize(
        possible.select("a", "b").join(one, "a").join(other, "b").mapInArrow(_similar, "a long, b long"), "similar-sets"
    )
    discard(possible, needed, sets)
    return found


def _compare_leaders(lists: DataFrame, leaders: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of the leading sets of every list with its others, and the lists without those leaders.

    A pair is made only if the lists left to both sets, counted from this one to the most frequent, are enough for a link.
    """
    order = Window.partitionBy("shingle").orderBy("alone", "set_id")
    # A single leader is the set most like the others. To miss no pair, it is enough that all smaller ones lead at some time.
    able = lists if leaders == 1 else lists.filter("smaller")
    lead = able.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= leaders).select(
        "shingle", "alone", F.col("set_id").alias("b"), F.col("n_shingles").alias("size"), F.col("left").alias("still"),
        F.col("component").alias("joined"),
    )
    pairs = (
        lists.drop("alone").join(lead, "shingle")
        .filter("set_id != b AND component != joined")
        .filter(f"{100 + SIMILARITY} * least(left, still) >= {SIMILARITY} * (n_shingles + size)")
        .select(F.least("set_id", "b").alias("a"), F.greatest("set_id", "b").alias("b")).distinct()
    )
    last = lead.groupBy("shingle").agg(F.max(F.struct("alone", F.col("b").alias("set_id"))).alias("last"))
    rest = lists.join(last, "shingle").filter(~F.col("smaller") | (F.struct("alone", "set_id") > F.col("last")))
    return pairs, rest.drop("last")


def _open_lists(lists: DataFrame, group: str) -> DataFrame:
    """Lists that may still hold a link: with several groups, and a set that can be the smaller one of a pair."""
    return (
        lists.groupBy("shingle").agg(F.min(group).alias("low"), F.max(group).alias("high"), F.max("smaller").alias("any"))
        .filter("low < high AND any").select("shingle")
    )


def _link_sets(known: DataFrame, texts: DataFrame) -> DataFrame:
    """Components of similar sets: node and component, both set_ids, for nodes above their component's smallest."""
    postings = known.select("set_id", "n_shingles", F.posexplode("rare").alias("before", "shingle"))
    # Of two similar sets the smaller one shares more than SIMILARITY per cent of its shingles, so the first list in which
    # they meet is among its rarest.
    postings = postings.withColumn("left", F.expr("n_shingles - before")).drop("before").withColumn(
        "smaller", F.expr(f"{100 + SIMILARITY} * left >= {2 * SIMILARITY} * n_shingles")
    )
    # Most lists have one set only and end here.
    postings = materialize(postings.join(_open_lists(postings, "set_id"), "shingle", "left_semi").distinct(), "shared-shingles")
    # Sets lead by how few of those rarest shingles no other set has. In a group of edited copies that puts the original
    # first, which is like all of them, while they need not be like each other.
    found = postings.groupBy("set_id").agg(F.count_if("smaller").alias("found"))
    rarest = F.expr(f"n_shingles - ceil({2 * SIMILARITY} * n_shingles / {100 + SIMILARITY}) + 1")
    lists = materialize(
        postings.join(found, "set_id").withColumns({"alone": rarest - F.col("found"), "component": F.col("set_id")}).drop("found"),
        "shared-shingles",
    )
    discard(postings)
    listed = materialize(
        known.join(lists.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "key", "counts")
        .dropDuplicates(["set_id"]),
        "listed-sets",
    )
    tried, links, leaders = None, None, 1
    while True:
        pairs, rest = _compare_leaders(lists, leaders)
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = materialize(pairs, "set-pairs")
        tried = pairs if tried is None else tried.union(pairs)
        found = _compare(pairs, listed, texts)
        if links is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            components = connected_components(links)
        rest = rest.drop("component").join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        rest = rest.withColumn("component", F.coalesce("component", "set_id"))
        done, lists = lists, materialize(rest.join(_open_lists(rest, "component"), "shingle", "left_semi"), "shared-shingles")
        discard(done)
        if lists.isEmpty():
            return components
        leaders *= 16


def _key() -> Column:
    """Tells documents apart, also those that repeat a doc_id."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))


def similar_documents(documents: DataFrame) -> DataFrame:
    """Link all documents (doc_id, text): doc_id, n_shingles, and component_id, the smallest doc_id
    that a chain of links reaches; key and kept say which document of a component stays."""
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        _key().alias("key"),
    )
    with small_batches(documents.sparkSession):
        frequent = _frequent_shingles(texts)
        known = materialize(
            texts.mapInArrow(
                lambda batches: _rare_shingles(batches, frequent),
                "doc_id long, key long, n_shingles long, set_id long, rare array<long>, counts binary",
            ),
            "rare-shingles",
        )
        filled = known.filter("n_shingles > 0")
        components = _link_sets(filled, texts)
    # The smallest doc_id, and some document to stay, of every set and then of every component.
    smallest = filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("key").alias("key"))
    named = smallest.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    of_component = named.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min("key").alias("kept_key"))
    of_set = named.select("set_id", "component").join(of_component, "component").drop("component")
    rows = known.select("doc_id", "key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
    return rows.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "key",
        F.coalesce(F.col("key") == F.col("kept_key"), F.lit(True)).alias("kept"),
    )


def drop_similar_documents(documents: DataFrame) -> DataFrame:
    """One document of each component, with all its columns, whatever these are called.

    Of rows that repeat doc_id and text one stays, too. All texts without words stay.
    """
    found = materialize(
        similar_documents(documents).filter("n_shingles > 0").groupBy("key")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).filter("NOT kept OR rows > 1"),
        "similar-documents",
    )
    keyed = documents.select(F.struct("*").alias("document"), _key().alias("key"))
    left = keyed.join(_if_few(found.select("key")), "key", "left_anti")
    repeated = found.filter("kept").select("key")
    if not repeated.isEmpty():
        left = left.unionByName(keyed.join(_if_few(repeated), "key", "left_semi").dropDuplicates(["key"]))
    return left.select("document.*")


def similar_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among the documents table, one row per document."""
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return similar_documents(documents).select("doc_id", "n_shingles", "component_id")
