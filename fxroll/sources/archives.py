"""Expand delivered ZIP archives of tick files into lines, on the executors.

Spark has no ZIP reader, so this is the one place Python runs on the executors: mapInArrow hands
each task Arrow batches of (path, content) rows (their size bounded by
spark.sql.execution.arrow.maxBytesPerBatch / maxRecordsPerBatch), and each archive is opened from
its bytes with the standard zipfile module. Members are decompressed as streams, a fixed-size
chunk at a time, and lines leave the task in bounded Arrow batches, so no archive is ever
inflated whole in memory. Everything downstream (field parsing, grouping, writing) is Spark SQL.

An archive is readable when it is a complete ZIP whose members all decompress with a correct
checksum; any other archive yields no lines and is reported as unreadable.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxroll.functions.ticks import (
    archive_month,
    archive_name_ok,
    archive_pair,
    field,
    line_fields,
    parse_price,
    tick_date,
    tick_timestamp,
)

# Ship this module's functions to the executors by value, so tasks do not depend on the package
# being installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes read from a member per step, and lines per output Arrow batch.
READ_CHUNK = 1 << 20
LINES_PER_BATCH = 8192

ARCHIVE_LINES_SCHEMA = "path string, member string, line string"
CHECKED_LINES_SCHEMA = "path string, modified timestamp, member string, line string, readable boolean, lines long"
ARCHIVE_SUMMARY_SCHEMA = (
    "path string, modified timestamp, readable boolean, csv_members int, other_members int, csv_lines bigint"
)


def _member_lines(zf, info):
    """Yield the lines of one member: they end in LF or CRLF; a last line without LF is kept as it is."""
    rest = b""
    with zf.open(info) as stream:
        while True:
            chunk = stream.read(READ_CHUNK)
            if not chunk:
                break
            parts = (rest + chunk).split(b"\n")
            rest = parts.pop()
            for raw in parts:
                yield raw[:-1] if raw.endswith(b"\r") else raw
    if rest:
        yield rest


def _inspect(blob):
    """(readable, csv_members, other_members, csv_lines) of one archive, read as a stream."""
    import io
    import zipfile

    try:
        with zipfile.ZipFile(io.BytesIO(blob)) as zf:
            csv_members = other_members = csv_lines = 0
            for info in zf.infolist():
                if info.filename.endswith(".csv"):
                    csv_members += 1
                    for _ in _member_lines(zf, info):
                        csv_lines += 1
                else:
                    other_members += 1
                    with zf.open(info) as stream:
                        while stream.read(READ_CHUNK):
                            pass
            return True, csv_members, other_members, csv_lines
    except Exception:
        # Truncated, corrupt, encrypted or otherwise undecodable: the archive is unreadable.
        return False, 0, 0, 0


def _summaries(batches):
    import pyarrow as pa

    for batch in batches:
        found = [(False, 0, 0, 0) if b is None else _inspect(b) for b in (c.as_py() for c in batch.column("content"))]
        kinds = [pa.bool_(), pa.int32(), pa.int32(), pa.int64()]
        yield pa.record_batch(
            [batch.column("path"), batch.column("modified"), *(pa.array(c, k) for c, k in zip(zip(*found), kinds))],
            names=["path", "modified", "readable", "csv_members", "other_members", "csv_lines"],
        )


def _csv_lines(blob):
    """(member, line) of an archive's CSV members, as far as it can be read."""
    import io
    import zipfile

    try:
        with zipfile.ZipFile(io.BytesIO(blob)) as zf:
            for info in zf.infolist():
                if info.filename.endswith(".csv"):
                    for raw in _member_lines(zf, info):
                        yield info.filename, raw.decode("utf-8", errors="replace")
    except Exception:
        # The check of the same archive reports it as unreadable, which drops these lines.
        return


def _lines(batches):
    from itertools import batched

    import pyarrow as pa

    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            blob = content.as_py()
            for rows in batched(_csv_lines(blob) if blob is not None else (), LINES_PER_BATCH):
                members, lines = zip(*rows)
                columns = [[path] * len(rows), members, lines]
                yield pa.record_batch([pa.array(c, pa.string()) for c in columns], names=["path", "member", "line"])


def _checked_lines(blob, wanted):
    """(member, line, None, None) of an archive's CSV members, if wanted, and last (None, None, readable, number of lines)."""
    import io
    import zipfile

    count = 0
    try:
        with zipfile.ZipFile(io.BytesIO(blob)) as zf:
            for info in zf.infolist():
                if wanted and info.filename.endswith(".csv"):
                    for raw in _member_lines(zf, info):
                        count += 1
                        yield info.filename, raw.decode("utf-8", errors="replace"), None, None
                else:
                    with zf.open(info) as stream:
                        while stream.read(READ_CHUNK):
                            pass
        readable = True
    except Exception:
        readable = False
    yield None, None, readable, count


def _lines_and_checks(batches):
    from itertools import batched

    import pyarrow as pa

    names = ["path", "modified", "member", "line", "readable", "lines"]
    kinds = (pa.string(), pa.string(), pa.bool_(), pa.int64())
    for batch in batches:
        for i, (content, wanted) in enumerate(zip(batch.column("content"), batch.column("wanted").to_pylist())):
            for rows in batched(_checked_lines(content.as_py(), wanted), LINES_PER_BATCH):
                own = batch.select(["path", "modified"]).take(pa.array([i] * len(rows)))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.record_batch([*own.columns, *columns], names=names)


def archive_summary(archives: DataFrame) -> DataFrame:
    """Per archive: modified, readable, CSV and other member counts, and CSV line count (0 if unreadable)."""
    return archives.select("path", "modified", "content").mapInArrow(_summaries, ARCHIVE_SUMMARY_SCHEMA)


def archive_lines(archives: DataFrame, summary: DataFrame) -> DataFrame:
    """(path, member, line) for every line of every CSV member of every readable archive.

    summary is the saved check of the same archives. Lines of archives that it reports as unreadable are
    dropped after reading, so that no join moves the archives' bytes and each is inflated once more only.
    """
    lines = archives.select("path", "content").mapInArrow(_lines, ARCHIVE_LINES_SCHEMA)
    return lines.join(summary.where(~F.col("readable")).select("path"), "path", "left_anti")


def checked_archive_lines(archives: DataFrame, pairs: list[str]) -> DataFrame:
    """Lines and checks of archives in one pass: (path, modified, member, line, readable, lines).

    Only archives of the pairs have lines here. One more row for every archive has readable, and lines, their number.
    Whether an archive can be read is known at its end only, so unreadable ones may have lines too.
    """
    wanted = F.coalesce(archive_pair("path").isin(pairs), F.lit(False)).alias("wanted")
    return archives.select("path", "modified", "content", wanted).mapInArrow(_lines_and_checks, CHECKED_LINES_SCHEMA)


def parse_archive_lines(lines: DataFrame, *kept: str) -> DataFrame:
    """Archive lines parsed like landed tick lines, after the columns to keep; pair and month come from the archive path."""
    split = lines.select(*kept, "path", "member", "line", line_fields("line").alias("_f"))
    return split.select(
        *kept,
        "path",
        "member",
        archive_pair("path").alias("pair"),
        archive_month("path").alias("file_month"),
        tick_timestamp(field("_f", 0)).alias("timestamp"),
        parse_price(field("_f", 1)).alias("bid"),
        parse_price(field("_f", 2)).alias("ask"),
        tick_date("line").alias("date"),
    )


def unzip_ticks(archives: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Tick rows of every CSV member of every readable archive, checked here unless a summary is given."""
    return parse_archive_lines(archive_lines(archives, archive_summary(archives) if summary is None else summary))


def archive_check(archives: DataFrame) -> DataFrame:
    """One status row per archive: unreadable, no_csv, empty or ok."""
    s = archive_summary(archives)
    status = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("csv_members") == 0, "no_csv")
        .when(F.col("csv_lines") == 0, "empty")
        .otherwise("ok")
    )
    return s.select(
        "path",
        "readable",
        archive_name_ok("path").alias("name_ok"),
        "csv_members",
        "other_members",
        "csv_lines",
        status.alias("status"),
    )


def read_archive_files(spark, path: str, glob: str = "*.zip") -> DataFrame:
    """Archives landed as files under path, as (path, modified, content)."""
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return raw.select(
        F.col("path"), F.col("modificationTime").alias("modified"), F.col("content")
    )
