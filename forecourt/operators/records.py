"""Transformations for scraped records. Each is one scrape attempt, with label-value pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, inline, struct, when

from forecourt.distributed.keyed import first_per_key
from forecourt.functions import pairs
from forecourt.schema import SOURCE_LABELS
from forecourt.sources.tables import require_columns

RECORD_COLUMNS = ("scrape_id", "url", "search_url", "run_ts")


def record_status() -> Column:
    """Return the first matching status: ``failed``, ``no_url``, ``empty_extraction`` or ``ok``."""
    attributes = col("attributes")
    return (
        when(~pairs.has_pairs(attributes), "failed")
        .when(col("url").isNull(), "no_url")
        .when(pairs.is_empty_extraction(attributes), "empty_extraction")
        .otherwise("ok")
    )


def filter_usable_records(scraped: DataFrame) -> DataFrame:
    """Return successful attempts that have a URL, including duplicate deliveries."""
    require_columns(scraped, ["url", "attributes"], "the scraped records")
    return scraped.filter(_is_usable())


def get_rejected_records(scraped: DataFrame) -> DataFrame:
    """Return the distinct attempts that ``offers_from_records`` rejects, with their ``status``."""
    rejected = scraped.filter(~_is_usable())
    return rejected.select(*RECORD_COLUMNS, record_status().alias("status")).distinct()


def promote_attributes(records: DataFrame) -> DataFrame:
    """Move known labels from ``attributes`` into text columns, leaving unmapped pairs in place."""
    attributes = col("attributes")
    return records.select(
        *[name for name in records.columns if name != "attributes"],
        *pairs.text_columns(attributes),
        pairs.unmapped_pairs(attributes).alias("attributes"),
    )


def offers_from_records(scraped: DataFrame) -> DataFrame:
    """Convert usable attempts to the offer schema, deduplicated by ``scrape_id``."""
    usable = filter_usable_records(scraped).select(*RECORD_COLUMNS, "attributes")
    # Promote first so that columns the caller does not need are pruned before the shuffle.
    return _deduplicate_by_scrape_id(promote_attributes(usable))


def attribute_profile(scraped: DataFrame) -> DataFrame:
    """Compute each label's frequency, distinct value count and mode across successful records."""
    successful = scraped.filter(pairs.has_pairs(col("attributes")))
    total = successful.agg(count_distinct("scrape_id")).scalar()
    value = col("value")
    most_frequent = F.min(when(value.isNotNull(), struct(-col("count"), value)))[
        "value"
    ]
    return (
        _deduplicate_by_scrape_id(successful)
        .select(inline(pairs.deduplicate_pairs(col("attributes"))))
        .groupBy("label", "value")
        .count()
        .groupBy("label")
        .agg(
            F.sum("count").alias("record_count"),
            count(value).alias("distinct_values"),
            most_frequent.alias("top_value"),
        )
        .select(
            "label",
            col("label").isin(*SOURCE_LABELS.values()).alias("is_known"),
            "record_count",
            (col("record_count") / total).alias("record_share"),
            "distinct_values",
            "top_value",
        )
    )


def _is_usable() -> Column:
    return pairs.has_pairs(col("attributes")) & col("url").isNotNull()


def _deduplicate_by_scrape_id(records: DataFrame) -> DataFrame:
    """Keep an arbitrary row per ``scrape_id``, since rows sharing one are exact duplicates."""
    return first_per_key(records, ["scrape_id"], ["scrape_id"])
