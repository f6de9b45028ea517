"""Column helpers that avoid re-evaluating expensive expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, from_json, inline, lit, struct


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns like ``withColumns``, but block predicate pushdown on them.

    Predicate pushdown inlines a column's full expression at every reference in the filter. Spark
    cannot push these predicates through a generator, so a single-row generator acts as an
    optimizer barrier. Filters on other columns are still pushed down to the scan.
    """
    computed_struct = struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, inline(array(computed_struct)))


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant string array as a single literal in the plan instead of one per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")
