"""Exact duplicate removal that spares the shuffle very frequent texts.

Texts are compared by SHA-256. A frequent-items sketch (Misra-Gries counters, mergeable and of fixed
size) names the digests that may be frequent. One pass counts those exactly; the verified ones, at
most FREQUENT of them, are broadcast and their copies are settled where they are read. All other
digests are rare enough that an ordinary shuffle by digest keeps every partition small.

Null texts count as empty. Of equal texts the row with the largest doc_id stays; null doc_ids come
last, and of rows that repeat doc_id and text exactly one stays. An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxroll.session import materialize

# Digests broadcast at most. A digest that misses the list has about 1 in FREQUENT of all rows or less.
FREQUENT = 1_000
SKETCH_COUNTERS = 20_000


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text column in UTF-8, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """For every row of documents (doc_id, text): doc_id, digest, keep_id, group_size, kept."""
    # One narrow copy serves all passes, and fixes the row numbers that tell repeated rows apart.
    rows = materialize(
        documents.select(
            F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row")).alias("own"),
            text_digest().alias("digest"),
        ),
        "text-digests",
    )
    candidates = rows.select(
        F.explode(F.expr(f"approx_top_k(xxhash64(digest), {FREQUENT}, {SKETCH_COUNTERS})")).alias("found")
    ).select(F.col("found.item").alias("short_digest"))
    frequent = (
        rows.join(F.broadcast(candidates), F.xxhash64("digest") == F.col("short_digest"), "left_semi")
        .groupBy("digest")
        .agg(F.max("own").alias("keep"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    # The list is saved so that both branches see the same one.
    frequent = F.broadcast(materialize(frequent, "frequent-texts"))
    settled = rows.join(frequent, "digest")
    same_text = Window.partitionBy("digest")
    shuffled = rows.join(frequent, "digest", "left_anti").select(
        "digest", "own",
        F.max("own").over(same_text).alias("keep"), F.count("*").over(same_text).alias("group_size"),
    )
    return settled.select(shuffled.columns).unionByName(shuffled).select(
        F.col("own.doc_id").alias("doc_id"), "digest", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("own.row") == F.col("keep.row")).alias("kept"),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of documents that stay, with all their columns, whatever these are called."""
    found = materialize(exact_duplicates(documents).filter("group_size > 1"), "exact-duplicates")
    by_key = found.groupBy("doc_id", "digest").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    keyed = documents.select(
        F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("own_id"), text_digest().alias("own_digest")
    )

    def rows_of(keys: DataFrame, how: str) -> DataFrame:
        same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_digest") == F.col("digest"))
        return keyed.join(keys.select("doc_id", "digest"), same, how)

    others = rows_of(by_key.filter("not kept or rows > 1"), "left_anti")
    # Rows that repeat both doc_id and text: one of them stays.
    repeated = rows_of(by_key.filter("kept and rows > 1"), "left_semi").dropDuplicates(["own_id", "own_digest"])
    return others.unionByName(repeated).select("document.*")


def exact_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among the documents table, one row per document."""
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return exact_duplicates(documents).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""
