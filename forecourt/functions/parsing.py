"""Parsers for numbers, timestamps and booleans in seller-entered and spreadsheet text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_replace, replace, when

_YEAR_PATTERN = r"\A\s*[0-9]+(\.[0-9]+)?\s*\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,6})?\z"


def parse_price(text: Column) -> Column:
    """Parse a price like ``41 299,99``; return 0 if it has no digits or multiple decimal marks."""
    normalised = replace(text, lit(","), lit("."))
    return _number_or_zero(regexp_replace(normalised, "[^0-9.]+", ""))


def parse_measure(text: Column) -> Column:
    """Parse a mileage, engine capacity or power, e.g. ``174 000 km``, ``1 596 cm3``, ``124.0``.

    Ignores the ``cm3`` unit and the trailing ``.0`` added by spreadsheets. Defaults to 0.
    """
    return _number_or_zero(
        regexp_replace(replace(text, lit("cm3")), r"\.0\z|[^0-9]", "")
    )


def parse_year(text: Column) -> Column:
    """Parse a plain decimal or return null. A bare cast would also accept ``2015d`` and ``NaN``."""
    return _cast_if(text, _YEAR_PATTERN, "double")


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp with a space or ``T`` separator; return null if invalid."""
    return _cast_if(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_flag(text: Column) -> Column:
    """Parse ``true``/``false`` (case-insensitive) or ``1``/``0``; return null otherwise."""
    return _cast_if(text, r"(?i)\A(true|false|1|0)\z", "boolean")


def parse_count(text: Column) -> Column:
    """Parse ASCII digits as an int; return null on invalid input or overflow."""
    return _cast_if(text, r"\A[0-9]+\z", "int")


def _cast_if(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))


def _number_or_zero(digits: Column) -> Column:
    # A failed cast throws internally; the leading zero avoids that cost for the many empty strings.
    return coalesce(concat(lit("0"), digits).try_cast("double"), lit(0.0))
