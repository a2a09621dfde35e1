"""Strict parsers for numbers, dates and timestamps stored as strings in snapshots and CSV files.

Spark's casts are far more lenient (whitespace, non-UTC offsets, single-digit months), so each parser validates
the format first and relies on the cast only for the range check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tracklake.functions.columns import case_when
from tracklake.schema import DATE, LONG, STRING, TIMESTAMP_NTZ

UNKNOWN_DATE = "0000"

_INTEGER_PATTERN = r"\A-?[0-9]+(\.0)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}(-[0-9]{2}){0,2}\z"
_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)?\z"
)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional '.0' suffix. Return null if invalid."""
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast(LONG)
    )


def parse_date(text: Column) -> Column:
    """Parse a full or partial date, defaulting a missing month or day to 1. Return null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast(DATE))


def parse_time(text: Column) -> Column:
    """Parse a UTC timestamp with second precision. Return null if invalid."""
    return F.when(
        text.rlike(_TIME_PATTERN), F.substring(text, 1, 19).try_cast(TIMESTAMP_NTZ)
    )


_PARSERS = {LONG: parse_integer, DATE: parse_date, TIMESTAMP_NTZ: parse_time}


def parse_value(text: Column, data_type: DataType) -> Column:
    return text if data_type == STRING else _PARSERS[data_type](text)


def is_malformed(text: Column, data_type: DataType) -> Column:
    """Check whether the text fails to parse as `data_type`. Nulls and unknown dates do not count as malformed."""
    parse_failed = text.isNotNull() & parse_value(text, data_type).isNull()
    return parse_failed & (text != UNKNOWN_DATE) if data_type == DATE else parse_failed


def date_precision(text: Column) -> Column:
    """Return 'year', 'month' or 'day' for a well-formed date string, or null if the date is unknown."""
    length = F.length(F.nullif(text, F.lit(UNKNOWN_DATE)))
    return case_when(
        [(length == 4, "year"), (length == 7, "month"), (length == 10, "day")]
    )
