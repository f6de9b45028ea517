"""Resolve "not modified" revisit records to full responses.

A crawler that receives a 304 archives only a revisit record. Its content comes from the latest
prior full response for the same canonical URL, provided that their cache validators match. The
as-of join runs on narrow rows in balanced partitions, so it tolerates any amount of URL skew.
Payloads are shuffled once, and only if a revisit needs them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    upper,
    when,
    xxhash64,
)

from forecourt.distributed.columns import with_columns_no_pushdown
from forecourt.distributed.ordered import greatest_before
from forecourt.distributed.sieve import bloom_lookup_join
from forecourt.sources.scratch import materialize

# Header fields that a 304 never updates (RFC 9111, sections 3.1 and 3.2): connection- or
# proxy-specific fields, and fields that describe the stored payload.
CONNECTION_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
PAYLOAD_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_URL_PARTS_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[^=]*|gclid|fbclid)(=|$)"
_RECORD_COLUMNS = (
    "record_id",
    "url",
    "fetched_at",
    "payload_digest",
    "status",
    "headers",
)


def canonical_url(url: Column) -> Column:
    """Normalize a URL so that fetches of the same resource share a join key.

    Lowercases the scheme and host, sorts query parameters and replaces an empty path with ``/``.
    Removes user info, default ports, fragments and tracking parameters. Non-URLs are unchanged.
    """
    scheme, host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in range(1, 5)
    )
    origin = lower(concat(scheme, host))
    origin = regexp_replace(origin, "^(http://.*):80$|^(https://.*):443$", "$1$2")
    params = array_remove(split(query, "&"), "")
    non_tracking_params = F.filter(
        params, lambda param: ~param.rlike(_TRACKING_PARAMETER_PATTERN)
    )
    query = nullif(array_join(sort_array(non_tracking_params), "&"), lit(""))
    resource = concat(origin, when(path == "", "/").otherwise(path))
    return when(scheme != "", concat_ws("?", resource, query)).otherwise(url)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, the output of ``read_warc``.

    Columns: ``record_id, url, canonical_url, fetched_at``; ``source_id, source_fetched_at`` of the
    latest full response strictly before the revisit; ``resolution``; and the restored ``status,
    headers, payload``. A full response is a 200 or 203 with no truncation or error. Timestamp ties
    are broken by the greatest ``record_id``. ``resolution`` is one of

    - ``validated``: the first validator present on both records matches, checking the payload
      digest, then ETag, then Last-Modified;
    - ``unvalidated``: the records share no validator, so the response is restored unverified;
    - ``validator_mismatch``: the archive lacks the crawler's version, so nothing is restored;
    - ``no_earlier_response``: no prior response exists, or the revisit has no URL or timestamp.

    Duplicate revisits produce duplicate rows. Extra input columns are ignored.
    """
    record_type = col("record_type")
    status = col("status")
    not_modified = col("profile").endswith("/server-not-modified") | (status == 304)
    is_revisit = record_type.isin("revisit", "response") & not_modified
    is_intact = col("truncated").isNull() & col("error").isNull()
    has_join_keys = col("url").isNotNull() & col("fetched_at").isNotNull()
    is_full = (
        (record_type == "response") & status.isin(200, 203) & is_intact & has_join_keys
    ).eqNullSafe(True)
    fetches = records.filter(is_revisit | is_full).select(
        *_RECORD_COLUMNS,
        "payload",
        is_full.alias("is_full"),
        canonical_url(col("url")).alias("canonical_url"),
        xxhash64("headers", "payload").alias("content_hash"),
        monotonically_increasing_id().alias("row"),
    )
    fetches = materialize(fetches, "fetches", compression="zstd")

    source_struct = struct(*_RECORD_COLUMNS, "payload").alias("source")
    sources = fetches.filter("is_full").select(
        col("row").alias("source_row"), source_struct
    )
    revisits = fetches.filter(~col("is_full")).select(
        "row", "canonical_url", *_RECORD_COLUMNS
    )
    revisits = materialize(
        revisits.join(_find_latest_prior_response(fetches), "row"), "revisits"
    )
    joined = bloom_lookup_join(revisits, sources, ["source_row"], "left")
    is_restorable = col("resolution").isin("validated", "unvalidated")
    return with_columns_no_pushdown(
        joined, {"resolution": _resolution_status(), "updates": _header_updates()}
    ).select(
        "record_id",
        "url",
        "canonical_url",
        "fetched_at",
        col("source.record_id").alias("source_id"),
        col("source.fetched_at").alias("source_fetched_at"),
        "resolution",
        when(is_restorable, col("source.status")).alias("status"),
        when(
            is_restorable, _merge_headers(col("source.headers"), col("updates"))
        ).alias("headers"),
        when(is_restorable, col("source.payload")).alias("payload"),
    )


def _find_latest_prior_response(fetches: DataFrame) -> DataFrame:
    # Revisits sort first on ties, so they never match a response with the same timestamp.
    order_by = ["fetched_at", "is_full", "record_id", "content_hash", "row"]
    response = when(col("is_full"), struct(*order_by))
    timeline = fetches.select("canonical_url", *order_by)
    return (
        greatest_before(timeline, ["canonical_url"], order_by, response, "latest")
        .filter(~col("is_full"))
        .select("row", col("latest.row").alias("source_row"))
    )


def _header_values(headers_column: str, name: str) -> Column:
    return F.filter(headers_column, lambda field: lower(field["name"]) == name)["value"]


def _resolution_status() -> Column:
    def get_validators(prefix: str) -> list[Column]:
        etag, last_modified = (
            get(_header_values(f"{prefix}headers", name), 0)
            for name in ("etag", "last-modified")
        )
        # A conditional GET uses weak ETag comparison, which ignores the ``W/`` prefix.
        return [
            upper(f"{prefix}payload_digest"),
            regexp_replace(etag, "^W/", ""),
            last_modified,
        ]

    pairs = zip(get_validators(""), get_validators("source."), strict=True)
    is_match = coalesce(
        *[revisit_value == source_value for revisit_value, source_value in pairs]
    )
    labels = array(lit("validator_mismatch"), lit("validated"))
    resolution = coalesce(get(labels, is_match.cast("int")), lit("unvalidated"))
    return when(col("source").isNull(), "no_earlier_response").otherwise(resolution)


def _header_updates() -> Column:
    """Return the 304 response's headers that are allowed to replace stored headers."""
    hop_by_hop = split(
        lower(array_join(_header_values("headers", "connection"), ",")), r"\s*,\s*"
    )

    def is_updatable(field: Column) -> Column:
        name = lower(field["name"])
        is_excluded = name.isin(*CONNECTION_HEADERS, *PAYLOAD_HEADERS)
        return ~is_excluded & ~array_contains(hop_by_hop, name)

    return coalesce(F.filter("headers", is_updatable), array())


def _merge_headers(stored: Column, updates: Column) -> Column:
    def has_no_update(field: Column) -> Column:
        return ~exists(
            updates, lambda update: lower(update["name"]) == lower(field["name"])
        )

    return concat(F.filter(coalesce(stored, array()), has_no_update), updates)
