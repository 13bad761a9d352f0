"""Column expressions over currency pairs and the flagship's percent changes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a listed pair: space, tab, CR, LF and the byte-order mark.
PAIR_STRIP_CHARS = " \t\r\n\ufeff"

# A clean pair: six capital letters, base currency then quote currency.
PAIR_REGEX = r"^[A-Z]{6}\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def clean_pair(raw) -> Column:
    """Strip white space and the byte-order mark, upper-case, and keep only six-letter pairs."""
    cleaned = F.upper(F.btrim(_col(raw), F.lit(PAIR_STRIP_CHARS)))
    return F.when(cleaned.rlike(PAIR_REGEX), cleaned)


def base_currency(pair) -> Column:
    """First three letters of a pair."""
    return F.substring(_col(pair), 1, 3)


def quote_currency(pair) -> Column:
    """Last three letters of a pair."""
    return F.substring(_col(pair), -3, 3)


def percent_change(start, end) -> Column:
    """(end - start) / start * 100, null when either is null or start is zero."""
    return F.try_divide(_col(end) - _col(start), _col(start)) * F.lit(100.0)


def reciprocal_change(start, end) -> Column:
    """(start / end - 1) * 100: the move of the quote currency, null when end is zero."""
    return (F.try_divide(_col(start), _col(end)) - F.lit(1.0)) * F.lit(100.0)


def negate(value) -> Column:
    """0 - value, which never gives -0.0."""
    return F.lit(0.0) - _col(value)


def gain_or_loss(pct) -> Column:
    """'gain', 'loss' or 'flat' by the sign of a percent change; null stays null."""
    p = _col(pct)
    return F.when(p > 0, "gain").when(p < 0, "loss").when(p == 0, "flat")


def series_label(pair, side) -> Column:
    """'EURUSD Bid' style chart labels."""
    return F.concat_ws(" ", _col(pair), _col(side))
