"""Strict string-to-number parsing and decimal rounding.

Spark's built-in cast accepts ``1d``, ``NaN`` and ``0x1p3`` as doubles, so inputs are validated with a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Decimal places beyond which the digits of a computed mean are floating-point noise.
_RELIABLE_DECIMAL_PLACES = 9


def whole_number_sql(text: str, data_type: str = "int", padded: bool = True) -> str:
    """Parse ``text`` as an optionally signed integer. Return null if it is malformed or overflows ``data_type``."""
    return f"IF({_matches_sql(text, INTEGER_PATTERN, padded)}, try_cast({text} AS {data_type}), NULL)"


def decimal_number_sql(text: str, padded: bool = True) -> str:
    """Parse ``text`` as a double with optional sign and exponent. Return null if it is malformed or not finite."""
    value = f"try_cast({text} AS double)"
    return f"IF({_matches_sql(text, DECIMAL_PATTERN, padded)} AND abs({value}) < double('inf'), {value}, NULL)"


def _matches_sql(text: str, pattern: str, padded: bool) -> str:
    padding = " *" if padded else ""
    return rf"{text} RLIKE r'^{padding}{pattern}{padding}\z'"


def round_as_decimal(value: Column, scale: int) -> Column:
    """Round half away from zero, even when floating-point error has turned 15.425 into 15.424999999999999."""
    return F.round(F.round(value, _RELIABLE_DECIMAL_PLACES), scale)
