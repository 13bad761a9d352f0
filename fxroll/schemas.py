"""Declared schemas of every table the library reads or writes.

Schemas are always declared, never inferred: inference costs an extra pass over the data and can
change a column's type from one delivery to the next.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One line of a landed tick CSV file, with the file it came from.
TICK_LINES = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line", StringType(), True),
        StructField("landed_at", TimestampType(), True),
    ]
)

# The three positional fields of a headerless tick CSV file.
TICK_CSV = StructType(
    [
        StructField("timestamp", StringType(), True),
        StructField("bid", FloatType(), True),
        StructField("ask", FloatType(), True),
    ]
)

# A parsed tick.
TICKS = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("pair", StringType(), True),
        StructField("file_month", StringType(), True),
        StructField("timestamp", StringType(), True),
        StructField("bid", FloatType(), True),
        StructField("ask", FloatType(), True),
        StructField("date", DateType(), True),
    ]
)

# A delivered ZIP archive of a monthly tick file.
TICK_ARCHIVES = StructType(
    [
        StructField("path", StringType(), True),
        StructField("modified", TimestampType(), True),
        StructField("content", BinaryType(), True),
    ]
)

# One row of the monthly short-term interest-rate export, bound by position.
RATE_ROWS = StructType(
    [
        StructField("location", StringType(), True),
        StructField("indicator", StringType(), True),
        StructField("subject", StringType(), True),
        StructField("measure", StringType(), True),
        StructField("frequency", StringType(), True),
        StructField("time", StringType(), True),
        StructField("value", FloatType(), True),
        StructField("flag_codes", StringType(), True),
    ]
)

# The stored rate table.
RATES = StructType(
    [
        StructField("location", StringType(), True),
        StructField("value", FloatType(), True),
        StructField("date", DateType(), True),
    ]
)

PAIR_LIST = StructType([StructField("pairs", StringType(), True)])

CURRENCIES = StructType(
    [
        StructField("currency", StringType(), True),
        StructField("country", StringType(), True),
        StructField("code", StringType(), True),
    ]
)

# Daily statistics columns shared by the stored and the freshly loaded daily tables.
DAILY_STATS = [
    StructField("min_bid", FloatType(), True),
    StructField("max_bid", FloatType(), True),
    StructField("avg_bid", DoubleType(), True),
    StructField("min_ask", FloatType(), True),
    StructField("max_ask", FloatType(), True),
    StructField("avg_ask", DoubleType(), True),
]

# The stored daily table: one row per pair and day.
FX_DAILY = StructType(
    [StructField("pair", StringType(), True), StructField("date", DateType(), True)] + DAILY_STATS
)

# The loaded daily table: one row per pair, file month and day.
DAILY_BY_FILE = StructType(
    [
        StructField("pair", StringType(), True),
        StructField("file_month", StringType(), True),
        StructField("date", DateType(), True),
    ]
    + DAILY_STATS
)

# The same table as stored: with the sums and counts behind its means.
DAILY_TOTALS_BY_FILE = StructType(
    DAILY_BY_FILE.fields
    + [
        StructField("bid_sum", DoubleType(), True),
        StructField("bid_count", LongType(), True),
        StructField("ask_sum", DoubleType(), True),
        StructField("ask_count", LongType(), True),
    ]
)

# Rows expanded from tick archives.
ARCHIVE_TICKS = StructType(
    [
        StructField("path", StringType(), True),
        StructField("member", StringType(), True),
        StructField("pair", StringType(), True),
        StructField("file_month", StringType(), True),
        StructField("timestamp", StringType(), True),
        StructField("bid", FloatType(), True),
        StructField("ask", FloatType(), True),
        StructField("date", DateType(), True),
    ]
)

# Project-table name -> declared schema.
TABLE_SCHEMAS = {
    "tick_lines": TICK_LINES,
    "tick_archives": TICK_ARCHIVES,
    "rate_rows": RATE_ROWS,
    "pair_list": PAIR_LIST,
    "currencies": CURRENCIES,
    "fx_daily": FX_DAILY,
}

DAILY_STAT_COLUMNS = ["min_bid", "max_bid", "avg_bid", "min_ask", "max_ask", "avg_ask"]
FX_DAILY_COLUMNS = ["pair", "date"] + DAILY_STAT_COLUMNS
DAILY_BY_FILE_COLUMNS = ["pair", "file_month", "date"] + DAILY_STAT_COLUMNS

__all__ = [
    "ARCHIVE_TICKS",
    "CURRENCIES",
    "DAILY_BY_FILE",
    "DAILY_BY_FILE_COLUMNS",
    "DAILY_STATS",
    "DAILY_TOTALS_BY_FILE",
    "DAILY_STAT_COLUMNS",
    "FX_DAILY",
    "FX_DAILY_COLUMNS",
    "PAIR_LIST",
    "RATES",
    "RATE_ROWS",
    "TABLE_SCHEMAS",
    "TICKS",
    "TICK_ARCHIVES",
    "TICK_CSV",
    "TICK_LINES",
]
