"""Cleaning and parsing helpers for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, trim, when

# Spark's cast also accepts Java literals such as "12d" or "0x1p3", which are not valid amounts.
_JAVA_ONLY_NUMBER = r"[0-9.][dDfF]|[xX]"


def is_blank(text: Column) -> Column:
    """Return true for null, empty or space-only strings. Tabs do not count as spaces."""
    return text.isNull() | (trim(text) == "")


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null so that CSV and table sources are handled consistently."""
    return nullif(text, lit(""))


def normalize_code(code: Column) -> Column:
    """Trim and lowercase a code."""
    return lower(trim(code))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation, NaN or Infinity as a double, returning null otherwise."""
    return when(~text.rlike(_JAVA_ONLY_NUMBER), text.try_cast("double"))
