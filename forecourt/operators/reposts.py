"""Detect reposts (the same car offered again under a new URL) by shared vehicle IDs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    translate,
    trim,
)

from forecourt.distributed.components import UNION_FIND_MAX_EDGES, connected_components
from forecourt.distributed.keyed import DIGEST_COLUMN, skew_join, with_digest
from forecourt.distributed.ordered import greatest_before
from forecourt.functions.parsing import parse_price
from forecourt.functions.times import full_days_between
from forecourt.operators.integrity import dedupe_offers
from forecourt.operators.inventory import filter_has_url
from forecourt.schema import HOME_CURRENCY
from forecourt.sources.scratch import materialize

# Attribute labels for the VIN and the registration plate on an offer page.
VEHICLE_ID_LABELS = ("VIN", "Numer rejestracyjny")


def extract_vehicle_ids(offers: DataFrame) -> DataFrame:
    """Extract each URL's VINs and plates, dropping values without a digit as placeholders."""
    normalized_id = translate(trim("value"), ascii_lowercase, ascii_uppercase)
    return (
        filter_has_url(offers)
        .select("url", inline("attributes"))
        .filter(col("label").isin(*VEHICLE_ID_LABELS) & col("value").rlike("[0-9]"))
        .select("url", "label", normalized_id.alias("mark"))
    )


def find_reposted_cars(
    offers: DataFrame, union_find_max_edges: int = UNION_FIND_MAX_EDGES
) -> DataFrame:
    """Return URLs linked directly or transitively by a shared vehicle ID, with their ``car_url``.

    Each URL is linked only to the minimum URL of each of its IDs, so the edge count stays linear:
    an ID shared by a million URLs produces a million edges.
    """
    vehicle_ids = materialize(extract_vehicle_ids(offers), "marks")
    hubs = (
        with_digest(vehicle_ids, ["mark"])
        .groupBy(DIGEST_COLUMN, "label", "mark")
        .agg(F.min("url").alias("hub"), F.max("url").alias("last"))
        .filter(col("hub") != col("last"))
    )
    edges = (
        skew_join(vehicle_ids, hubs, ["label", "mark"], "inner")
        .select("url", "hub")
        .toDF("a", "b")
    )
    return connected_components(edges, union_find_max_edges).toDF("url", "car_url")


def group_reposts(
    offers: DataFrame, union_find_max_edges: int = UNION_FIND_MAX_EDGES
) -> DataFrame:
    """Return every URL with its car's minimum URL, URL count and earliest ``first_seen``."""
    urls = (
        filter_has_url(offers)
        .groupBy("url")
        .agg(F.min("first_seen").alias("first_seen"))
    )
    members = urls.join(find_reposted_cars(offers, union_find_max_edges), "url", "left")
    car_stats = (
        members.dropna(subset="car_url")
        .groupBy("car_url")
        .agg(count("*").alias("url_count"), F.min("first_seen").alias("car_first_seen"))
    )
    with_car_url = members.withColumn("car_url", coalesce("car_url", "url"))
    return skew_join(with_car_url, car_stats, ["car_url"]).select(
        "url",
        "car_url",
        coalesce("url_count", lit(1)).alias("url_count"),
        coalesce("car_first_seen", "first_seen").alias("car_first_seen"),
    )


def compute_repost_price_changes(offers: DataFrame) -> DataFrame:
    """Compute the price change between consecutive priced URLs of the same car."""
    deduplicated = dedupe_offers(filter_has_url(offers))
    priced = (
        deduplicated.filter(
            (col("currency") == HOME_CURRENCY) & col("first_seen").isNotNull()
        )
        .select("url", "first_seen", parse_price(col("price_raw")).alias("price"))
        .filter(col("price") > 0)
    )
    order_cols = ["first_seen", "url"]
    with_previous = greatest_before(
        priced.join(find_reposted_cars(offers), "url"),
        ["car_url"],
        order_cols,
        struct(*order_cols, "price"),
        "previous",
    )
    return with_previous.filter(col("previous").isNotNull()).select(
        "url",
        "car_url",
        col("previous.url").alias("previous_url"),
        col("previous.price").alias("previous_price"),
        "price",
        (col("price") / col("previous.price")).alias("price_factor"),
        full_days_between(col("previous.first_seen"), col("first_seen")).alias(
            "days_between"
        ),
    )
