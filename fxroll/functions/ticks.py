"""Column expressions that parse landed tick files and their names.

All are built-in Spark SQL expressions, so they run inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A landed tick file name: DAT_ASCII_<six capital letters>_T_<yyyyMM>.csv, month 01 to 12.
# (No capture groups: the pair and month sit at fixed positions of a valid name.)
TICK_FILE_REGEX = r"^DAT_ASCII_[A-Z]{6}_T_[0-9]{4}(0[1-9]|1[0-2])\.csv\z"

# A delivered archive path ends in _ASCII_<six capital letters>_T_T<yyyyMM>.zip.
ARCHIVE_PATH_REGEX = r"_ASCII_([A-Z]{6})_T_T([0-9]{6})\.zip\z"

DIGITS = "0123456789"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def tick_file_valid(file_name) -> Column:
    """True when the name follows the landed tick file pattern exactly (case matters)."""
    fn = _col(file_name)
    return F.coalesce(fn.rlike(TICK_FILE_REGEX), F.lit(False))


def tick_file_pair(file_name) -> Column:
    """The pair of a valid tick file name, else null."""
    fn = _col(file_name)
    return F.when(tick_file_valid(fn), valid_file_pair(fn))


def tick_file_month(file_name) -> Column:
    """The yyyyMM month of a valid tick file name, else null."""
    fn = _col(file_name)
    return F.when(tick_file_valid(fn), valid_file_month(fn))


def valid_file_pair(file_name) -> Column:
    """The pair of a name already known to be valid: a fixed slice, no second regex."""
    return F.substring(_col(file_name), 11, 6)


def valid_file_month(file_name) -> Column:
    """The yyyyMM month of a name already known to be valid."""
    return F.substring(_col(file_name), 20, 6)


def tick_file_name(pair, month) -> Column:
    """DAT_ASCII_<pair>_T_<yyyyMM>.csv for a pair and a yyyyMM month string."""
    return F.concat(F.lit("DAT_ASCII_"), _col(pair), F.lit("_T_"), _col(month), F.lit(".csv"))


def archive_name_ok(path) -> Column:
    """True when an archive path ends in _ASCII_<PAIR>_T_T<yyyyMM>.zip."""
    return F.coalesce(_col(path).rlike(ARCHIVE_PATH_REGEX), F.lit(False))


def archive_pair(path) -> Column:
    p = _col(path)
    return F.when(archive_name_ok(p), F.regexp_extract(p, ARCHIVE_PATH_REGEX, 1))


def archive_month(path) -> Column:
    p = _col(path)
    return F.when(archive_name_ok(p), F.regexp_extract(p, ARCHIVE_PATH_REGEX, 2))


def line_fields(line) -> Column:
    """The line split at commas, keeping at most three fields plus the unsplit rest.

    Splitting once into an array and picking fields from it avoids re-splitting a long line once
    per field.
    """
    return F.split(_col(line), ",", 4)


def field(fields, index: int) -> Column:
    """The index-th (0-based) field, null when the line has fewer fields."""
    return F.get(_col(fields), index)


def tick_timestamp(time_field) -> Column:
    """The time text as it is, null when empty."""
    return F.nullif(_col(time_field), F.lit(""))


def plain_decimal(text) -> Column:
    """True for an optional minus, digits, and optionally a point followed by digits.

    Decided with character deletes instead of a regex match, which costs a matcher per row.
    """
    t = _col(text)
    unsigned = F.when(t.startswith("-"), F.substring(t, 2, 1 << 30)).otherwise(t)
    rest = F.translate(unsigned, DIGITS, "")
    return (
        (F.length(unsigned) > 0)
        & ((rest == "") | ((rest == ".") & ~unsigned.startswith(".") & ~unsigned.endswith(".")))
    )


def parse_price(price_field) -> Column:
    """A price field as a 32-bit float when it is a plain decimal after trimming spaces, else null.

    Spark's own cast is more lenient (it accepts exponents, tabs and special values), so the
    shape is checked first.
    """
    trimmed = F.trim(_col(price_field))
    return F.when(plain_decimal(trimmed), trimmed.cast("float"))


def tick_date(text) -> Column:
    """The first eight characters of the time text read as yyyyMMdd, null unless a valid date.

    Pass either the time field or the whole line: eight digits hold no comma, so the line's first
    eight characters equal the time field's whenever either forms a date. Reading them from the
    line avoids splitting it, which keeps date filters that Spark pushes below the parse cheap.

    The eight characters, all digits, are read as one integer and split into year, month and day with integer
    arithmetic; the day is checked against the month's length before the date is built. This
    is several times cheaper per row than a date-pattern parser.
    """
    prefix = F.substring(_col(text), 1, 8)
    n = prefix.try_cast("int")
    year = F.floor(n / 10000).cast("int")
    month = (F.floor(n / 100) % 100).cast("int")
    day = (n % 100).cast("int")
    shaped = (F.length(prefix) == 8) & (F.translate(prefix, DIGITS, "") == "") & (year >= 1) & month.between(1, 12) & (day >= 1)
    month_days = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(shaped, F.when(day <= month_days, F.make_date(year, month, day)))


def tick_millis(timestamp, date) -> Column:
    """Milliseconds from 1970 to a time text of exactly yyyyMMdd HHmmssSSS, null unless a valid date and time of day.

    date is the text's date as tick_date reads it.
    """
    t = _col(timestamp)
    clock = F.substring(t, 10, 9)
    n = clock.try_cast("int")
    hour, minute, rest = F.floor(n / 10_000_000), F.floor(n / 100_000) % 100, n % 100_000
    shaped = (F.length(t) == 18) & (F.substring(t, 9, 1) == " ") & (F.translate(clock, DIGITS, "") == "")
    valid = shaped & (hour < 24) & (minute < 60) & (rest < 60_000)
    return F.when(valid, F.unix_date(_col(date)).cast("long") * 86_400_000 + hour * 3_600_000 + minute * 60_000 + rest)


def clock_time(millis) -> Column:
    """The time that lies so many milliseconds after 1970, without a time zone."""
    seconds = (_col(millis) / 1000).cast("decimal(18,3)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def short_line(fields) -> Column:
    """True when the line has fewer than three comma-separated fields."""
    return F.size(_col(fields)) < 3


def date_month(date) -> Column:
    """yyyyMM of a date."""
    return F.date_format(_col(date), "yyyyMM")
