"""Column expressions for the monthly rate export."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A monthly rate time: four digits, a hyphen and a month 01 to 12.
MONTH_TIME_REGEX = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def month_date(time) -> Column:
    """First day of the month for a yyyy-MM time; null for quarterly, annual or other times."""
    t = F.col(time) if isinstance(time, str) else time
    return F.when(t.rlike(MONTH_TIME_REGEX), F.try_to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))
