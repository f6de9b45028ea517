"""Display formatting for column values. All rounding is half to even."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    concat,
    format_number,
    format_string,
    length,
    lit,
    substring,
    when,
)


def truncate_text(text: Column, longest: int, keep: int) -> Column:
    """Truncate ``text`` to ``keep`` characters plus ``...`` if it is longer than ``longest``."""
    truncated = concat(substring(text, 1, keep), lit("..."))
    return when(length(text) > longest, truncated).otherwise(text)


def car_label(brand: Column, model: Column) -> Column:
    return truncate_text(concat(brand, lit(" "), model), longest=20, keep=17)


def money_text(amount: Column) -> Column:
    """Format an amount with thousands separators and no decimals, e.g. ``41,300``."""
    return format_number(amount, 0)


def year_text(year: Column) -> Column:
    return bround(year).cast("long").cast("string")


def score_text(score: Column) -> Column:
    """Format a score as a signed percentage, e.g. ``+23.4%``."""
    sign = when(score < 0, "-").when(score >= 0, "+")
    return concat(sign, format_string("%.1f%%", bround(F.abs(score), 1)))
