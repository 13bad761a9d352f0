"""Archive expansion against a brute-force reading of the same bytes with zipfile."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from fxroll.sources.archives import archive_check, archive_summary, unzip_ticks

T = dt.datetime(2020, 3, 1)


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def corrupt_crc(blob: bytes) -> bytes:
    """Flip a byte of the first member's data so its checksum no longer matches."""
    data = bytearray(blob)
    name_len = int.from_bytes(data[26:28], "little")
    extra_len = int.from_bytes(data[28:30], "little")
    start = 30 + name_len + extra_len
    data[start + 2] ^= 0xFF
    return bytes(data)


def archives(spark):
    # Made-up archives: clean, CRLF with a gap report, no final newline, empty member,
    # a truncated download and a damaged member.
    good = make_zip({"DAT_ASCII_EURUSD_T_202001.csv": b"20200102 0,1.5,1.6,0\n20200103 0,oops,1.7,0\n"})
    crlf = make_zip({
        "DAT_ASCII_USDJPY_T_202002.csv": b"20200203 0,108.5,108.75,0\r\n20200204 0,109,109.5\r\n\r\nlast,1,2",
        "DAT_ASCII_USDJPY_T_202002.txt": b"Gap report\r\n",
    })
    empty = make_zip({"DAT_ASCII_GBPUSD_T_202001.csv": b""})
    txt_only = make_zip({"notes.txt": b"nothing"})
    truncated = good[: len(good) // 2]
    damaged = corrupt_crc(make_zip({"DAT_ASCII_EURUSD_T_202003.csv": b"20200302 0,1.5,1.6,0\n" * 50}))
    rows = [
        ("in/1/FXARCHIVE_ASCII_EURUSD_T_T202001.zip", T, good),
        ("in/1/FXARCHIVE_ASCII_USDJPY_T_T202002.zip", T, crlf),
        ("in/2/FXARCHIVE_ASCII_GBPUSD_T_T202001.zip", T, empty),
        ("in/2/odd-name.zip", T, txt_only),
        ("in/3/FXARCHIVE_ASCII_EURUSD_T_T202002.zip", T, truncated),
        ("in/3/FXARCHIVE_ASCII_EURUSD_T_T202003.zip", T, damaged),
    ]
    return spark.createDataFrame(rows, "path string, modified timestamp, content binary"), rows


def brute_force_lines(rows):
    out = []
    for path, _, blob in rows:
        try:
            zf = zipfile.ZipFile(io.BytesIO(blob))
            if zf.testzip() is not None:
                continue
            members = [(i.filename, zf.read(i)) for i in zf.infolist()]
        except Exception:
            continue
        for name, data in members:
            if not name.endswith(".csv") or not data:
                continue
            text = data.decode("utf-8")
            parts = text.split("\n")
            if parts[-1] == "":
                parts.pop()
            for p in parts:
                out.append((path, name, p[:-1] if p.endswith("\r") else p))
    return sorted(out)


def test_summary_matches_brute_force(spark):
    df, rows = archives(spark)
    got = {r.path: (r.readable, r.csv_members, r.other_members, r.csv_lines) for r in archive_summary(df).collect()}
    expected_lines = brute_force_lines(rows)
    for path, _, _ in rows:
        n = sum(1 for p, _, _ in expected_lines if p == path)
        if got[path][0]:
            assert got[path][3] == n
    assert got["in/3/FXARCHIVE_ASCII_EURUSD_T_T202002.zip"] == (False, 0, 0, 0)
    assert got["in/3/FXARCHIVE_ASCII_EURUSD_T_T202003.zip"] == (False, 0, 0, 0)
    assert got["in/1/FXARCHIVE_ASCII_USDJPY_T_T202002.zip"] == (True, 1, 1, 4)


def test_unzip_ticks_rows(spark):
    df, rows = archives(spark)
    got = unzip_ticks(df).collect()
    assert sorted((r.path, r.member, r.timestamp or "") for r in got) == sorted(
        (p, m, line.split(",")[0]) for p, m, line in brute_force_lines(rows)
    )
    jpy = {r.timestamp: (r.pair, r.file_month, r.bid, r.ask, r.date) for r in got if r.pair == "USDJPY"}
    assert jpy["20200203 0"] == ("USDJPY", "202002", 108.5, 108.75, dt.date(2020, 2, 3))
    assert jpy["last"] == ("USDJPY", "202002", 1.0, 2.0, None)
    assert jpy[None] == ("USDJPY", "202002", None, None, None)


def test_archive_check_statuses(spark):
    df, _ = archives(spark)
    got = {r.path: (r.name_ok, r.status) for r in archive_check(df).collect()}
    assert got == {
        "in/1/FXARCHIVE_ASCII_EURUSD_T_T202001.zip": (True, "ok"),
        "in/1/FXARCHIVE_ASCII_USDJPY_T_T202002.zip": (True, "ok"),
        "in/2/FXARCHIVE_ASCII_GBPUSD_T_T202001.zip": (True, "empty"),
        "in/2/odd-name.zip": (False, "no_csv"),
        "in/3/FXARCHIVE_ASCII_EURUSD_T_T202002.zip": (True, "unreadable"),
        "in/3/FXARCHIVE_ASCII_EURUSD_T_T202003.zip": (True, "unreadable"),
    }


def test_table_archives_match_brute_force(spark, sf001):
    import duckdb

    rows = duckdb.connect().execute(f"SELECT path, modified, content FROM '{sf001}/tick_archives.parquet'").fetchall()
    df = spark.read.parquet(f"{sf001}/tick_archives.parquet")
    got = sorted((r.path, r.member, r.timestamp or "") for r in unzip_ticks(df).collect())
    assert got == sorted((p, m, line.split(",")[0]) for p, m, line in brute_force_lines(rows))


def _py_price(field):
    """Brute-force price rule: a plain decimal after trimming spaces, as a 32-bit float."""
    import re
    import struct

    if field is None:
        return None
    text = field.strip(" ")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    return struct.unpack("f", struct.pack("f", float(text)))[0]


def _py_date(line):
    """Brute-force date rule: the first eight characters as yyyyMMdd, when a real date."""
    head = line.split(",")[0][:8]
    if len(head) != 8 or not head.isdigit():
        return None
    try:
        return dt.date(int(head[:4]), int(head[4:6]), int(head[6:8]))
    except ValueError:
        return None


def test_table_archive_check_and_daily_load_brute_force(spark, sf001, out_dir):
    import re
    from collections import defaultdict

    import duckdb

    from fxroll.plans import loads

    tables = duckdb.connect()
    rows = tables.execute(f"SELECT path, modified, content FROM '{sf001}/tick_archives.parquet'").fetchall()
    listed = {r[0] for r in spark.read.parquet(f"{sf001}/pair_list.parquet").collect()}
    listed = {p.strip(" \t\r\n\ufeff").upper() for p in listed}

    statuses = {}
    best = {}
    for path, modified, blob in rows:
        try:
            zf = zipfile.ZipFile(io.BytesIO(blob))
            ok = zf.testzip() is None
        except Exception:
            ok = False
        statuses[path] = ok
        m = re.search(r"_ASCII_([A-Z]{6})_T_T([0-9]{6})\.zip$", path)
        if ok and m and m.group(1) in listed:
            key = (m.group(1), m.group(2))
            if key not in best or (modified, path) > best[key][:2]:
                best[key] = (modified, path, blob)
    got = {r.path: r.readable for r in archive_check(spark.read.parquet(f"{sf001}/tick_archives.parquet")).collect()}
    assert got == statuses

    groups = defaultdict(lambda: {"bid": [], "ask": []})
    for (pair, month), (_, path, blob) in best.items():
        zf = zipfile.ZipFile(io.BytesIO(blob))
        for name in zf.namelist():
            if not name.endswith(".csv"):
                continue
            text = zf.read(name).decode("utf-8", errors="replace")
            parts = text.split("\n")
            if parts and parts[-1] == "":
                parts.pop()
            for line in parts:
                line = line[:-1] if line.endswith("\r") else line
                fields = line.split(",")
                g = groups[(pair, month, _py_date(line))]
                bid = _py_price(fields[1]) if len(fields) > 1 else None
                ask = _py_price(fields[2]) if len(fields) > 2 else None
                if bid is not None:
                    g["bid"].append(bid)
                if ask is not None:
                    g["ask"].append(ask)

    def stats(values):
        if not values:
            return (None, None, None)
        return (min(values), max(values), round(sum(values) / len(values), 6))

    expected = sorted(
        (k[0], k[1], str(k[2]), *stats(v["bid"]), *stats(v["ask"])) for k, v in groups.items()
    )
    loaded = loads.load_daily_archives(
        spark,
        spark.read.parquet(f"{sf001}/tick_archives.parquet"),
        spark.read.parquet(f"{sf001}/pair_list.parquet"),
        out_dir + "/daily",
        out_dir + "/quarantine",
    )
    actual = sorted(
        (r.pair, r.file_month, str(r.date), r.min_bid, r.max_bid,
         None if r.avg_bid is None else round(r.avg_bid, 6), r.min_ask, r.max_ask,
         None if r.avg_ask is None else round(r.avg_ask, 6))
        for r in loaded.collect()
    )
    assert actual == expected
