"""Strict parsers from strings to typed values. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, format_string, lit, lower, regexp_replace, when

# All Unicode whitespace characters; the highest code point is U+3000.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Accepted string representations of a boolean flag.
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. Unlike ``trim``, this includes tabs and line breaks."""
    return btrim(text, lit(_WHITESPACE))


def to_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as ``sql_type``. Returns null on overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def is_number(text: Column) -> Column:
    """Check whether text is a decimal number. A plain cast would also accept ``NaN``, ``1d`` and ``0x1p3``."""
    return text.rlike(_NUMBER_PATTERN)


def to_number(text: Column) -> Column:
    """Parse a decimal number as a double."""
    return when(is_number(text), text.try_cast("double"))


def plain_decimal(number: Column) -> Column:
    """Format a double without scientific notation. The result round-trips exactly."""
    return regexp_replace(format_string("%.340f", number), r"\.?0++\z", "")


def to_flag(text: Column) -> Column:
    """Parse a manually entered boolean, ignoring case and surrounding whitespace."""
    normalized = lower(strip(text))
    return when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )
