"""Fuzzy matching of reposts that share no VIN or registration plate.

A reposted car has the same specifications and location, slightly higher mileage and a similar
price. Listings are bucketed by fingerprint and mileage, then split into a few groups (``kind``) by
their other attributes and price band. For each URL, the latest earlier URL in every compatible
group is a candidate predecessor. These are as-of lookups, so even large groups of similar listings
need no pairwise comparison, and an incompatible car cannot mask a predecessor.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    lower,
    nullifzero,
    replace,
    struct,
    to_json,
    trim,
    upper,
    when,
    xxhash64,
)

from forecourt.distributed.actions import run_concurrently
from forecourt.distributed.keyed import skew_join, first_per_key
from forecourt.distributed.ordered import greatest_before
from forecourt.distributed.sieve import bloom_prefilter
from forecourt.functions.times import full_days_between
from forecourt.operators.integrity import dedupe_offers
from forecourt.operators.inventory import filter_has_url
from forecourt.operators.reposts import (
    VEHICLE_ID_LABELS,
    find_reposted_cars,
    extract_vehicle_ids,
)
from forecourt.pricing.features import with_features
from forecourt.schema import HOME_CURRENCY, UNKNOWN_LOCATION
from forecourt.sources.scratch import materialize

# Together with brand and model, these form a car's fingerprint. At most one may be null.
_MATCH_COLUMNS = ("year", "engine_capacity", "power", "location")

# Sellers often omit these, so all may be null on one side. Non-null values must match.
_DETAIL_COLUMNS = ("fuel", "gearbox", "body")

# Columns used to rank and explain matches. Their order defines how listing structs sort.
_EVIDENCE_COLUMNS = ("first_seen", "url", "search_url", "mileage", "price")

_BUCKET_KEY = ("fingerprint", "thousands")
_PRICE_BANDS_PER_FACTOR = 32


@dataclass(frozen=True)
class RepostRules:
    """Thresholds for how much a repost may differ from its predecessor.

    Mileage is rounded to thousands. Prices are binned so that 32 bands span ``most_price_factor``.
    """

    least_mileage_gain: int = -1
    most_mileage_gain: int = 2
    most_days: int = 120
    most_price_factor: float = 1.5


def find_unmarked_reposts(
    offers: DataFrame, rules: RepostRules = RepostRules()
) -> DataFrame:
    """Return one row per URL that is a likely repost of ``previous_url``, with match evidence.

    Reposts already linked to their predecessor by a vehicle ID are excluded. Sellers also change
    IDs, so a match is kept even if ``marks_differ`` is true. ``same_search`` matches are preferred:
    reposts tend to appear in the same search, while coincidental matches rarely do.
    """
    current = col("listing")
    previous = col("previous")
    days = full_days_between(previous["first_seen"], current["first_seen"])
    price_factor = current["price"] / previous["price"]
    candidates, cars = run_concurrently(
        offers.sparkSession,
        lambda: _with_predecessors(_explode_fingerprints(_listings(offers)), rules),
        lambda: find_reposted_cars(offers),
    )
    id_flags = col("marks")
    previous_id_flags = col("previous_marks")
    shares_id_label = greatest(
        lit(False), *[id_flags[n] & previous_id_flags[n] for n in VEHICLE_ID_LABELS]
    )
    same_search = coalesce(current["search_url"] == previous["search_url"], lit(False))
    match_order = [
        same_search.desc(),
        desc("previous.first_seen"),
        desc("previous.url"),
    ]
    matches = first_per_key(
        candidates.filter(days <= rules.most_days), ["url"], match_order
    )
    evidence = matches.select(
        "url",
        previous["url"].alias("previous_url"),
        days.alias("days_between"),
        (current["mileage"] - previous["mileage"]).alias("mileage_gain"),
        price_factor.alias("price_factor"),
        same_search.alias("same_search"),
    )
    flagged = _with_identifier_labels(_exclude_same_car_matches(evidence, cars), offers)
    return flagged.select(*evidence.columns, shares_id_label.alias("marks_differ"))


def _exclude_same_car_matches(matches: DataFrame, cars: DataFrame) -> DataFrame:
    """Drop matches whose two URLs are already known to be the same car."""
    joined = skew_join(
        matches, cars.toDF("previous_url", "previous_car"), ["previous_url"]
    )
    is_same_car = col("car_url") == col("previous_car")
    return skew_join(joined, cars, ["url"]).filter(~is_same_car.eqNullSafe(True))


def _with_identifier_labels(matches: DataFrame, offers: DataFrame) -> DataFrame:
    """Add ``marks`` and ``previous_marks``, which flag the vehicle ID labels each URL has."""
    label_aggs = [
        bool_or(col("label") == label).alias(label) for label in VEHICLE_ID_LABELS
    ]
    id_flags = (
        extract_vehicle_ids(offers)
        .groupBy("url")
        .agg(struct(*label_aggs).alias("marks"))
    )
    joined = skew_join(
        matches, id_flags.toDF("previous_url", "previous_marks"), ["previous_url"]
    )
    return skew_join(joined, id_flags, ["url"])


def _listings(offers: DataFrame) -> DataFrame:
    """Deduplicate by URL, null out unknown values and require a segment, timestamp and mileage."""
    has_valid_price = (col("price") > 0) & (upper(trim("currency")) == HOME_CURRENCY)
    normalized_cols = {
        "segment": lower(replace("brand_model", lit(" "))),
        "price": when(has_valid_price, col("price")),
        "location": when(~col("location").isin("", UNKNOWN_LOCATION), col("location")),
        **{name: nullifzero(name) for name in ("mileage", "engine_capacity", "power")},
    }
    listing = struct(*_EVIDENCE_COLUMNS, *_MATCH_COLUMNS, *_DETAIL_COLUMNS)
    listings = (
        with_features(dedupe_offers(filter_has_url(offers)))
        .withColumns(normalized_cols)
        .dropna(subset=["brand_model", "first_seen", "mileage"])
        .select("segment", listing.alias("listing"))
    )
    return materialize(listings, "listings", "zstd")


def _explode_fingerprints(listings: DataFrame) -> DataFrame:
    """Explode each listing into one row per ``fingerprint`` (blocking key) it could match on.

    A listing has a full fingerprint and a partial one omitting each match column. A partial one
    is kept only if some listing sharing it has a null in that column. Within a fingerprint,
    ``follows`` is true for all but the oldest listings and ``precedes`` for all but the newest.
    """
    fingerprints = array(*map(_build_fingerprint, (None, *_MATCH_COLUMNS)))
    exploded = listings.select("listing", inline(fingerprints)).filter("is_known")
    first_seen = col("listing.first_seen")
    oldest = col("oldest")
    newest = col("newest")
    time_bounds = F.min(first_seen).alias("oldest"), F.max(first_seen).alias("newest")
    blocks = (
        exploded.groupBy("fingerprint")
        .agg(*time_bounds, bool_or("is_needed").alias("is_needed"))
        .filter(col("is_needed") & (oldest < newest))
    )
    blocks = materialize(blocks.drop("is_needed"), "crowds")
    prefiltered = bloom_prefilter(
        exploded.select("fingerprint", "listing"), blocks, ["fingerprint"]
    )
    return skew_join(prefiltered, blocks, ["fingerprint"], "inner").select(
        *prefiltered.columns,
        (first_seen > oldest).alias("follows"),
        (first_seen < newest).alias("precedes")
    )


def _build_fingerprint(without: str | None) -> Column:
    listing = col("listing")
    match_cols = [listing[name] for name in _MATCH_COLUMNS if name != without]
    return struct(
        xxhash64(lit(without or ""), "segment", *match_cols).alias("fingerprint"),
        least(*map(isnotnull, match_cols)).alias("is_known"),
        (listing[without].isNull() if without else lit(True)).alias("is_needed"),
    )


def _with_predecessors(candidates: DataFrame, rules: RepostRules) -> DataFrame:
    """Return one row per ``listing`` and candidate predecessor (``previous``), with its ``url``.

    If a group's last listing is earlier, it is the predecessor and the as-of lookup is skipped.
    """
    listing = col("listing")
    band_factor = rules.most_price_factor ** (1 / _PRICE_BANDS_PER_FACTOR)
    band = floor(log(band_factor, listing["price"])).alias("band")
    entries = candidates.select(
        "fingerprint",
        F.round(listing["mileage"] / 1000).alias("thousands"),
        struct(
            *[listing[n].alias(n) for n in (*_MATCH_COLUMNS, *_DETAIL_COLUMNS)], band
        ).alias("kind"),
        struct(*[listing[n].alias(n) for n in _EVIDENCE_COLUMNS]).alias("listing"),
        "follows",
        "precedes",
    )
    entries = materialize(entries, "lookalikes", "zstd")
    flag_cols = ("follows", "precedes")
    probes, entries = (entries.filter(flag).drop(*flag_cols) for flag in flag_cols)
    requests = materialize(
        _build_lookup_requests(probes, entries, rules), "questions", "zstd"
    )
    needs_lookup = col("previous").isNull()
    resolved = requests.filter(~needs_lookup).select("listing", "previous")
    looked_up = _lookup_latest_earlier_entries(
        requests.filter(needs_lookup).select(*entries.columns), entries
    )
    return resolved.union(looked_up).withColumn("url", listing["url"])


def _build_lookup_requests(
    probes: DataFrame, entries: DataFrame, rules: RepostRules
) -> DataFrame:
    """Pair each probe listing with the key of every compatible group that has an earlier entry.

    The join key includes a mileage bin, sized so that each listing probes at most two bins.
    """
    first_seen = col("listing.first_seen")
    thousands = col("thousands")
    last_listing = col("last")
    bin_width = 2 * max(1, rules.most_mileage_gain - rules.least_mileage_gain + 1)
    groups = (
        entries.groupBy(*_BUCKET_KEY, "kind")
        .agg(F.min(first_seen).alias("began"), F.max("listing").alias("last"))
        .withColumn("stretch", floor(thousands / bin_width))
    )
    probe_attrs = col("own")
    group_attrs = col("kind")
    mileage_bounds = [
        col("driven") - gain
        for gain in (rules.most_mileage_gain, rules.least_mileage_gain)
    ]
    mileage_bins = array_distinct(
        array(*[floor(bound / bin_width) for bound in mileage_bounds])
    )
    probes = probes.withColumnsRenamed({"kind": "own", "thousands": "driven"})
    probes = probes.withColumn("stretch", explode(mileage_bins))
    reject_conditions = [
        ~thousands.between(*mileage_bounds),
        col("began") >= first_seen,
        full_days_between(last_listing["first_seen"], first_seen) > rules.most_days,
        F.abs(probe_attrs["band"] - group_attrs["band"]) >= _PRICE_BANDS_PER_FACTOR,
        *[
            probe_attrs[name] != group_attrs[name]
            for name in (*_MATCH_COLUMNS, *_DETAIL_COLUMNS)
        ],
    ]
    return (
        skew_join(probes, groups, ["fingerprint", "stretch"], "inner")
        .filter(~greatest(*reject_conditions))
        .select(
            *entries.columns,
            when(last_listing["first_seen"] < first_seen, last_listing).alias(
                "previous"
            )
        )
    )


def _lookup_latest_earlier_entries(
    requests: DataFrame, entries: DataFrame
) -> DataFrame:
    """Find the latest earlier entry in each request's group. Equal timestamps do not match."""
    events = bloom_prefilter(entries, requests, _BUCKET_KEY).withColumn(
        "enters", lit(True)
    )
    events = events.union(requests.withColumn("enters", lit(False)))
    keyed_events = events.withColumns(
        {"shelf": to_json("kind"), "url": col("listing.url")}
    )
    resolved = greatest_before(
        keyed_events.drop("kind"),
        [*_BUCKET_KEY, "shelf"],
        ["listing.first_seen", "enters", "url"],
        when(col("enters"), col("listing")),
        "previous",
    )
    return resolved.filter(~col("enters")).select("listing", "previous")
