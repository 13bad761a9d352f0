"""Quality rules with robust outlier rejection per language and source.

Every document gets counts of words, symbols, repeated lines and repeated word triples, and two fixed
rules. The documents that pass them are then held against their own kind: per language and source, the
minimum-covariance-determinant estimate finds the centre and spread of the most compact three quarters
of the documents, and a document too far from that centre by Mahalanobis distance is rejected. The
estimate starts from medians and quartiles and is refined by concentration steps, each of which keeps
the closest documents and cannot increase the determinant.

Null texts have no words and fail the rules. Null languages and sources form groups of their own.
Groups below MIN_GROUP documents use the estimate of their whole language, small languages that of all
documents; if even those are too few, nothing is rejected as an outlier.
"""

from __future__ import annotations

import os
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.session import materialize

# What a word is: anything between white space.
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
CAPITALS = r"[^\p{Lu}]+"
MIN_WORDS = 50

MIN_GROUP = 200
COMPACT_SHARE = 0.75
CONCENTRATION_STEPS = 3
# The most compact three quarters of normal data spread less than all of it: by this factor in each variance,
# COMPACT_SHARE / P(chi-square with 7 degrees of freedom <= its quantile with 5 at COMPACT_SHARE).
CONSISTENCY = 1.412
# Squared distance from which a document is rejected: the chi-square quantile with 5 degrees of freedom, one
# for each statistic, beyond which one in 10,000 normal documents lies.
MAX_DISTANCE = 25.745

# Transformed statistics and the least spread assumed for each. Many groups have no symbols or repeated
# lines at all in most documents, and a single one must not make a document infinitely far away.
STATISTICS: dict[str, tuple[str, float]] = {
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.035),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.10),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.08),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.05),
}
NAMES = list(STATISTICS)
PAIRS = list(combinations_with_replacement(range(len(NAMES)), 2))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add the counts of each text to the rows of documents (text column `text`, dropped)."""
    split = documents.withColumns({
        "words": F.array_remove(F.split("text", GAP), ""),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, "")),
        "n_capitals": F.length(F.regexp_replace("text", CAPITALS, "")),
    }).drop("text")
    counted = split.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
    }).drop("lines")
    windows = counted.withColumn("windows", F.expr("""
        sort_array(transform(
            if(n_words < 3, array(), sequence(0, int(n_words) - 3)),
            i -> struct(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)) AS hash, i AS at)))
    """)).drop("words")
    repeated = windows.withColumn("repeated", F.expr("""
        sort_array(transform(
            filter(windows, (w, i) -> w.hash = get(windows, i - 1).hash or w.hash = get(windows, i + 1).hash),
            w -> w.at))
    """)).drop("windows")
    # A window covers three words, less those that the next repeated window covers as well.
    return repeated.withColumns({
        "n_repeat_words": F.expr("""
            aggregate(transform(repeated, (w, i) -> least(3L, coalesce(get(repeated, i + 1) - w, 3L))),
                      0L, (total, n) -> total + n)
        """),
        "n_symbols": F.col("n_symbols").cast("long"),
        "n_capitals": F.col("n_capitals").cast("long"),
    }).drop("repeated")


def _distance(estimate: DataFrame) -> Column:
    """Squared Mahalanobis distance of a row's statistics, given its group's estimate."""
    total = F.lit(0.0)
    for i in range(len(NAMES)):
        part = F.lit(0.0)
        for j in range(i + 1):
            part = part + estimate[f"w{i}_{j}"] * (F.col(NAMES[j]) - estimate[f"m{j}"])
        total = total + part * part
    return total


def _whitening(moments: DataFrame) -> DataFrame:
    """From means m and covariances c: the inverse Cholesky factor w, for distances without inversion."""
    frame, size = moments, range(len(NAMES))
    for j in size:
        for i in range(j, len(NAMES)):
            rest = F.col(f"c{j}_{i}")
            for k in range(j):
                rest = rest - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}")
            frame = frame.withColumn(f"l{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}_{j}"))
    for j in size:
        for i in range(j, len(NAMES)):
            known = F.lit(1.0 if i == j else 0.0)
            for k in range(j, i):
                known = known - F.col(f"l{i}_{k}") * F.col(f"w{k}_{j}")
            frame = frame.withColumn(f"w{i}_{j}", known / F.col(f"l{i}_{i}"))
    return frame.select("cell", *[f"m{i}" for i in size], *[f"w{i}_{j}" for i in size for j in range(i + 1)])


def _floor(i: int, j: int) -> float:
    return STATISTICS[NAMES[i]][1] ** 2 if i == j else 0.0


def _first_estimate(rows: DataFrame) -> DataFrame:
    """Medians, and variances from the quartiles."""
    quartiles = rows.groupBy("cell").agg(*[
        F.percentile_approx(name, [0.25, 0.5, 0.75], 1_000).alias(f"q{i}") for i, name in enumerate(NAMES)
    ])
    spread = {
        f"c{i}_{j}": F.pow((F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.349, 2) + _floor(i, i)
        if i == j else F.lit(0.0)
        for i, j in PAIRS
    }
    return _whitening(quartiles.withColumns({f"m{i}": F.get(f"q{i}", F.lit(1)) for i in range(len(NAMES))} | spread))


def _concentrate(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Means and covariances of the share of each group that is closest by the estimate so far."""
    measured = rows.join(estimate, "cell").select("cell", *NAMES, _distance(estimate).alias("distance"))
    limits = measured.groupBy("cell").agg(F.percentile_approx("distance", COMPACT_SHARE, 1_000).alias("limit"))
    closest = measured.join(limits, "cell").filter("distance <= limit")
    means = {f"m{i}": F.avg(name) for i, name in enumerate(NAMES)}
    spread = {f"c{i}_{j}": CONSISTENCY * F.covar_pop(NAMES[i], NAMES[j]) + _floor(i, j) for i, j in PAIRS}
    return _whitening(closest.groupBy("cell").agg(*[c.alias(k) for k, c in (means | spread).items()]))


def _with_cells(rows: DataFrame) -> DataFrame:
    """Add the group whose estimate holds for a row: its language and source, language, or all."""
    groups = rows.filter("not base_failed").groupBy("_lang", "_source").count()
    sizes = groups.join(groups.groupBy("_lang").agg(F.sum("count").alias("in_lang")), "_lang")
    cells = sizes.select("_lang", "_source", F.expr(f"""
        CASE WHEN count >= {MIN_GROUP} THEN to_json(struct(_lang, _source))
             WHEN in_lang >= {MIN_GROUP} THEN to_json(struct(_lang)) ELSE '' END
    """).alias("cell"))
    return rows.join(cells, ["_lang", "_source"], "left")


def _vectors(rows: DataFrame) -> DataFrame:
    """The statistics of every group that judges documents: all that pass the rules in it, whatever judges them."""
    passing = rows.filter("not base_failed")
    groups = F.expr("array(to_json(struct(_lang, _source)), to_json(struct(_lang)), '')")
    vectors = passing.select(F.explode(groups).alias("cell"), *NAMES)
    return vectors.join(passing.select("cell").distinct(), "cell", "left_semi")


def quality_outliers(documents: DataFrame) -> DataFrame:
    """Judge all documents (doc_id, text, lang, source).

    Returns doc_id, the counts of text_statistics, base_failed, distance (squared, null where the
    rules failed or there was no estimate) and kept.
    """
    group = {f"_{c}": F.to_json(F.array(F.col(c).cast("string"))) for c in ("lang", "source")}
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *[c.alias(k) for k, c in group.items()],
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = materialize(text_statistics(texts).withColumn("base_failed", failed), "text-statistics")
    rows = _with_cells(counts).withColumns({
        name: F.when(~F.col("base_failed"), F.expr(formula)) for name, (formula, _) in STATISTICS.items()
    })
    passing = materialize(_vectors(rows), "quality-vectors")
    estimate = materialize(_first_estimate(passing), "quality-estimate")
    for _ in range(CONCENTRATION_STEPS):
        estimate = materialize(_concentrate(passing, estimate), "quality-estimate")
    enough = passing.groupBy("cell").count().filter(f"count >= {MIN_GROUP}").select("cell")
    estimate = estimate.join(enough, "cell", "left_semi")
    judged = rows.join(estimate, "cell", "left").withColumn("distance", _distance(estimate))
    return judged.select(
        *[c for c in counts.columns if not c.startswith("_")], "distance",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True))).alias("kept"),
    )


def quality_outliers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the documents table: counts, fixed rules and the robust verdict of each document."""
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality_outliers(documents).select(*first, "distance")
