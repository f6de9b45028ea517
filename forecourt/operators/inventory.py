"""Queries over the offer store: active offers, URLs, counts and changes between versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lag,
    last,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from forecourt.distributed.keyed import DIGEST_COLUMN, skew_join, with_digest


def filter_has_url(df: DataFrame) -> DataFrame:
    """Drop rows with a null URL, which can never match in a join."""
    return df.filter(col("url").isNotNull())


def active_offers(offers: DataFrame) -> DataFrame:
    return offers.filter(col("is_active"))


def distinct_urls(offers: DataFrame) -> DataFrame:
    return filter_has_url(offers).select("url").distinct()


def urls_by_search(offers: DataFrame) -> DataFrame:
    """Return the distinct non-null (``search_url``, ``url``) pairs."""
    return offers.select("search_url", "url").dropna().distinct()


def urls_for_search(offers: DataFrame, search_url: str) -> DataFrame:
    return distinct_urls(offers.filter(col("search_url") == search_url))


def offer_stats(offers: DataFrame) -> DataFrame:
    """Return one row with total, active and inactive offer counts and the number of searches."""
    return offers.agg(
        *_state_counts(), count_distinct("search_url").alias("search_urls")
    )


def search_stats(offers: DataFrame) -> DataFrame:
    """Return offer counts, distinct URL counts and shared URL counts per search."""
    search_url_stats = offers.groupBy("search_url", "url").agg(
        *_state_counts(), F.max("last_seen").alias("last_seen")
    )
    shared_urls = (
        filter_has_url(search_url_stats)
        .groupBy("url")
        .agg(count("*").alias("holders"), count("search_url").alias("owners"))
        .filter(col("holders") > 1)
    )
    has_other_owner = col("owners") > col("search_url").isNotNull().cast("int")
    sums = [
        F.sum(c).alias(c) for c in ("total_offers", "active_offers", "inactive_offers")
    ]
    return (
        skew_join(search_url_stats, shared_urls, ["url"])
        .groupBy("search_url")
        .agg(
            *sums,
            count("url").alias("urls"),
            count_if(has_other_owner).alias("shared_urls"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def changed_rows(rows: DataFrame, status_updates: DataFrame) -> DataFrame:
    """For each ``step`` after 0, return all rows of URLs whose row count or content changed.

    A step's ``rows`` and ``status_updates`` each replace all earlier ones for the same URL. Changes
    are detected on summaries, so the rows are shuffled once regardless of the number of steps.
    """
    status = struct("is_active", "last_seen")
    events = _row_summaries(filter_has_url(rows)).unionByName(
        status_updates.select("url", "step", status.alias("verdict")),
        allowMissingColumns=True,
    )
    url_window = Window.partitionBy(DIGEST_COLUMN, "url").orderBy("step")
    states = with_digest(events, ["url"]).withColumns(
        {
            name: last(name, ignorenulls=True).over(url_window)
            for name in ("held", "verdict")
        }
    )
    url_status = when(col("verdict.is_active").isNotNull(), col("verdict"))
    url_status = coalesce(url_status, "held.stamp")
    signature = struct(
        "held.content", url_status, when(url_status.isNull(), col("held.stamped"))
    )
    changes = (
        states.withColumn("look", signature)
        .withColumn("is_same", col("look").eqNullSafe(lag("look").over(url_window)))
        .filter(~col("is_same") & (col("step") > 0))
        .groupBy(DIGEST_COLUMN, "url", col("held.step").alias("since"))
        .agg(collect_list(struct("step", "verdict")).alias("changes"))
    )
    changed = skew_join(
        rows.withColumnRenamed("step", "since"), changes, ["url", "since"], "inner"
    )
    status_exprs = {
        name: coalesce(f"verdict.{name}", name) for name in ("is_active", "last_seen")
    }
    return (
        changed.select("*", inline("changes"))
        .withColumns(status_exprs)
        .select(*rows.columns)
    )


def version_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the URLs that were added, deactivated, reactivated or changed only in ``last_seen``.

    Within a version, a URL is active if any of its rows is active, and its ``last_seen`` is the
    maximum over its rows.
    """

    def tag_side(offers: DataFrame, side: str) -> DataFrame:
        return filter_has_url(offers).select(
            "url", "is_active", "last_seen", lit(side).alias("side")
        )

    def build_side_aggs(side: str) -> list[Column]:
        is_side = col("side") == side
        return [
            bool_or(is_side).alias(f"in_{side}"),
            (count_if(is_side & col("is_active")) > 0).alias(f"{side}_active"),
            F.max(when(is_side, col("last_seen"))).alias(f"{side}_last_seen"),
        ]

    change_kind = (
        when(~col("in_old"), "added")
        .when(col("old_active") & ~col("new_active"), "deactivated")
        .when(~col("old_active") & col("new_active"), "reactivated")
        .when(~col("old_last_seen").eqNullSafe(col("new_last_seen")), "restamped")
    )
    return (
        tag_side(old, "old")
        .unionByName(tag_side(new, "new"))
        .groupBy("url")
        .agg(*build_side_aggs("old"), *build_side_aggs("new"))
        .select(
            "url", change_kind.alias("change_kind"), "old_last_seen", "new_last_seen"
        )
        .filter(col("change_kind").isNotNull())
    )


def _state_counts() -> list[Column]:
    """Build the offer count aggregates. A null ``is_active`` is neither active nor inactive."""
    return [
        count("*").alias("total_offers"),
        count_if("is_active").alias("active_offers"),
        count_if(~col("is_active")).alias("inactive_offers"),
    ]


def _row_summaries(rows: DataFrame) -> DataFrame:
    """Summarize the rows of each URL and step in a ``held`` struct.

    ``content`` is a checksum without the status columns (``is_active``, ``last_seen``). If all rows
    share a non-null status, ``stamp`` holds it; otherwise ``stamped`` is a checksum including it.
    """

    def checksum(columns: list[str]) -> Column:
        # xxhash64 skips nulls, so hash the null flags too to capture their positions.
        return F.sum(xxhash64(*columns, *map(isnull, columns)).cast("decimal(20)"))

    status_cols = ["is_active", "last_seen"]
    content_cols = [name for name in rows.columns if name not in ("step", *status_cols)]
    same_status = least(
        *[(count(c) == count("*")) & (F.min(c) == F.max(c)) for c in status_cols]
    )
    summary = struct(
        "step",
        xxhash64(count("*"), checksum(content_cols)).alias("content"),
        when(~same_status, xxhash64(checksum([*content_cols, *status_cols]))).alias(
            "stamped"
        ),
        when(
            same_status, struct(*[F.min(name).alias(name) for name in status_cols])
        ).alias("stamp"),
    )
    return rows.groupBy("url", "step").agg(summary.alias("held"))
