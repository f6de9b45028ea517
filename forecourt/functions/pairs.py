"""Helpers for arrays of label-value pairs, the flexible schema used for scraped offers.

Labels are matched exactly. For duplicate labels, the last pair is used even if its value is null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    get,
    reverse,
    size,
    sort_array,
    when,
)

from forecourt.schema import SOURCE_LABELS, UNKNOWN_LOCATION


def last_value(pairs: Column, label: Column | str) -> Column:
    """Return the last value for ``label``, or null if the label is missing."""
    return _lookup(reverse(pairs["label"]), reverse(pairs["value"]), label)


def text_columns(pairs: Column) -> list[Column]:
    """Return the store's text columns, each populated from its source label."""
    labels = reverse(pairs["label"])
    values = reverse(pairs["value"])
    return [
        _lookup(labels, values, label).alias(name)
        for name, label in SOURCE_LABELS.items()
    ]


def deduplicate_pairs(pairs: Column) -> Column:
    """Keep the last pair for each non-null label."""
    return F.filter(_keep_last_per_label(pairs), lambda pair: pair["label"].isNotNull())


def unmapped_pairs(pairs: Column) -> Column:
    """Return the last pair for each label not mapped to a text column, sorted by label."""
    mapped_labels = list(SOURCE_LABELS.values())
    return sort_array(
        F.filter(
            _keep_last_per_label(pairs), lambda pair: ~pair["label"].isin(mapped_labels)
        )
    )


def has_pairs(pairs: Column) -> Column:
    return pairs.isNotNull() & (size(pairs) > 0)


def is_empty_extraction(pairs: Column) -> Column:
    """Check whether only the default location was extracted, as when the scraper is blocked."""
    first_pair = get(pairs, 0)
    return (
        (size(pairs) == 1)
        & (first_pair["label"] == SOURCE_LABELS["location"])
        & (first_pair["value"] == UNKNOWN_LOCATION)
    )


def _lookup(labels: Column, values: Column, label: Column | str) -> Column:
    return get(values, array_position(labels, label).cast("int") - 1)


def _keep_last_per_label(pairs: Column) -> Column:
    labels, num_pairs = pairs["label"], size(pairs)

    def is_last_occurrence(pair: Column, index: Column) -> Column:
        return array_position(F.slice(labels, index + 2, num_pairs), pair["label"]) == 0

    # Duplicate labels are rare, and detecting them is much cheaper than checking every pair.
    has_duplicates = size(array_distinct(labels)) < num_pairs
    return when(has_duplicates, F.filter(pairs, is_last_occurrence)).otherwise(pairs)
