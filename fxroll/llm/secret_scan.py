"""Find credentials in texts, and link the parts of multipart credentials.

Some patterns are secrets by themselves: assignments such as `token = ...`, access key ids, and long
hexadecimal strings. Others are weak: a random-looking string may be anything. Weak candidates are
reported only when a complementary part stands close by. Access identifiers, candidate secrets and
endpoints are joined as intervals within a scope of SCOPE characters in the same text; a candidate
with an identifier in its scope is reported together with it and with any endpoint there.

Positions count code points, ends are exclusive. Null texts count as empty and have no secrets.
Repeated rows are scanned each for itself. An empty table gives an empty result.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.llm.exact_dedup import text_digest
from fxroll.session import materialize

SCOPE = 300
PLACEHOLDER = "<secret>"


@dataclass(frozen=True)
class Pattern:
    """Matches of a Java regular expression whose `group` has at least `least` characters."""

    kind: str
    regex: str
    group: int = 0
    least: int = 1


# Secrets by themselves, in the order in which spans with the same start are listed.
STRONG = [
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=6,
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", least=20),
    # Shorter runs are passed over by the pattern itself: ordinary words are full of them.
    Pattern("hex", r"[0-9a-f]{24,}", least=24),
]
# Parts that mean something together only.
IDENTIFIER = Pattern(
    "identifier",
    r"""(?i)\b(?:client_?id|access_?key(?:_?id)?|account|user(?:_?name)?|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
)
# 20 characters or more with a digit, a small and a capital letter among them.
CANDIDATE = Pattern(
    "candidate",
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[A-Z0-9+/_=-]*[a-z])(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{20,}",
)
ENDPOINT = Pattern("endpoint", r"""(?i)\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://[^\s"'<>]+""")
KINDS = [p.kind for p in (*STRONG, IDENTIFIER, CANDIDATE, ENDPOINT)]

SPANS = "array<struct<start: int, rank: int, end: int>>"


def spans(pattern: Pattern) -> Column:
    """Spans of the pattern's matches in column `text`, leftmost first and not overlapping."""
    regex = F.lit(pattern.regex)
    found = F.arrays_zip(
        F.transform(F.split("text", pattern.regex, -1), lambda gap: F.length(gap)).alias("gap"),
        F.transform(F.regexp_extract_all("text", regex, F.lit(0)), lambda match: F.length(match)).alias("match"),
        F.transform(F.regexp_extract_all("text", regex, F.lit(pattern.group)), lambda part: F.length(part)).alias("part"),
    )
    # Matches and the text between them add up to the text, which gives every match its place.
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(so_far: Column, item: Column) -> Column:
        start = so_far["at"] + item["gap"]
        end = start + F.coalesce(item["match"], F.lit(0))
        own = F.struct(start.alias("start"), F.lit(KINDS.index(pattern.kind)).alias("rank"), end.alias("end"))
        kept = F.when(item["part"] >= pattern.least, F.concat(so_far["spans"], F.array(own))).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    walked = F.aggregate(found, nothing, step, lambda end: end["spans"])
    return F.when(F.col("text").rlike(pattern.regex), walked).otherwise(F.array().cast(SPANS))


def _overlaps(span: Column, others: str) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (o["end"] > span["start"]))


def link_parts(parts: DataFrame) -> DataFrame:
    """Interval join of credential parts: the spans of each row that complement each other.

    parts: row, and arrays of spans identifiers, candidates and endpoints. Returns row and spans.
    """
    def placed(name: str) -> DataFrame:
        return parts.select("row", F.explode(name).alias(name)).withColumn("scope", F.floor(F.col(f"{name}.start") / SCOPE))

    # A span lies within SCOPE characters of another only in the same or a neighbouring stretch.
    candidates = placed("candidates").withColumn("scope", F.explode(F.expr("sequence(scope - 1, scope + 1)")))

    def near(name: str) -> DataFrame:
        close = F.abs(F.col(f"{name}.start") - F.col("candidates.start")) <= SCOPE
        return candidates.join(placed(name), ["row", "scope"]).filter(close).select("row", "candidates", F.col(name).alias("part"))

    linked = near("identifiers")
    complete = linked.select("row", "candidates").distinct()
    addresses = near("endpoints").join(complete, ["row", "candidates"], "left_semi")
    found = linked.select("row", F.explode(F.array("candidates", "part")).alias("span"))
    return found.union(addresses.select("row", "part")).groupBy("row").agg(F.collect_set("span").alias("linked"))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Scan all documents (doc_id, text): doc_id, text_digest, strong and spans.

    spans holds start, rank (position of the kind in KINDS) and end of everything reported, by start;
    strong holds those that are secrets by themselves.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    strong = texts.withColumn("strong", F.array_sort(F.concat(*[spans(p) for p in STRONG])))
    weak = {"identifiers": IDENTIFIER, "candidates": CANDIDATE, "endpoints": ENDPOINT}
    # Only texts with both parts of a pair are worth the other patterns.
    both = F.col("text").rlike(CANDIDATE.regex) & F.col("text").rlike(f"{STRONG[1].regex}|{IDENTIFIER.regex}")
    scanned = materialize(
        strong.withColumns({k: F.when(both, spans(p)).otherwise(F.array().cast(SPANS)) for k, p in weak.items()})
        .withColumns({"row": F.monotonically_increasing_id(), "text_digest": text_digest()})
        .drop("text"),
        "credential-parts",
    )
    parts = scanned.filter(F.size("candidates") > 0).select(
        "row", "endpoints",
        F.concat("identifiers", _of_kind("strong", "access")).alias("identifiers"),
        F.filter("candidates", lambda s: ~_overlaps(s, "strong")).alias("candidates"),
    )
    linked = F.coalesce("linked", F.array().cast(SPANS))
    return scanned.join(link_parts(parts), "row", "left").select(
        "doc_id", "text_digest", "strong", F.array_sort(F.array_union("strong", linked)).alias("spans")
    )


def _of_kind(name: str, kind: str) -> Column:
    return F.filter(name, lambda s: s["rank"] == KINDS.index(kind))


def _listed(name: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(name, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ","
    )


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The same documents with every reported span replaced by PLACEHOLDER, and n_chars brought up to date.

    All other columns stay as they are, whatever they are called.
    """
    found = find_secrets(documents).filter(F.size("spans") > 0).groupBy("text_digest").agg(F.first("spans").alias("spans"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(so_far: Column, span: Column) -> Column:
        # Spans that touch or overlap share one placeholder.
        between = F.substring("text", so_far["at"] + 1, span["start"] - so_far["at"])
        joined = (so_far["at"] > 0) & (span["start"] <= so_far["at"])
        return F.struct(
            F.greatest(so_far["at"], span["end"]).alias("at"),
            F.when(joined, so_far["text"]).otherwise(F.concat(so_far["text"], between, F.lit(PLACEHOLDER))).alias("text"),
        )

    clean = F.aggregate(
        "spans", start, step, lambda end: F.concat(end["text"], F.substring("text", end["at"] + 1, F.length("text")))
    )
    keyed = documents.select(F.struct("*").alias("document"), "text", text_digest().alias("text_digest"))
    redacted = keyed.join(found, "text_digest", "left").withColumn("clean", F.when(F.col("spans").isNotNull(), clean))
    changed = F.col("document").withField("text", F.col("clean"))
    if "n_chars" in documents.columns:
        changed = changed.withField("n_chars", F.length("clean").cast(documents.schema["n_chars"].dataType))
    return redacted.select(F.when(F.col("clean").isNotNull(), changed).otherwise(F.col("document")).alias("document")).select("document.*")


def secret_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the documents table: counts of each kind, a digest of the strong spans, and all spans."""
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    counts = [F.size(_of_kind("strong", p.kind)).cast("long").alias(f"n_{p.kind}") for p in STRONG]
    return find_secrets(documents).select(
        "doc_id", *counts, F.sha2(_listed("strong").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans")
    )
