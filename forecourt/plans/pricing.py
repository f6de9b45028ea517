"""The pricing job, and pipelines that update the store before pricing it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from forecourt.distributed.keyed import skew_join
from forecourt.errors import ForecourtError, NoUsableOffersError
from forecourt.operators.integrity import duplicate_count
from forecourt.operators.inventory import active_offers
from forecourt.pages.layout import DEFAULT_LAYOUT, SiteLayout
from forecourt.plans.maintenance import clean_store
from forecourt.plans.result import JobResult, collect_metrics
from forecourt.plans.update import INSERTED_URLS, apply_backlog, update_from_pages
from forecourt.pricing import deals
from forecourt.pricing.curved import CurvedPriceModel
from forecourt.pricing.features import FEATURES, MODEL_FEATURES, PRICING_YEAR
from forecourt.pricing.market import Market
from forecourt.pricing.model import RATING_COLUMNS, PriceModel, rate_by_average
from forecourt.sources.exports import CsvExport
from forecourt.sources.store import OfferStore


def rate_active_offers(
    offers: DataFrame, columns: Sequence[str] = (), pricing_year: int = PRICING_YEAR
) -> DataFrame:
    """Train the price model on the active offers and rate them, keeping the given ``columns``."""
    market = Market(active_offers(offers), [*columns, *MODEL_FEATURES], pricing_year)
    return PriceModel.train(market).rate(market.training)


def rate_batch(
    model: PriceModel | CurvedPriceModel, batch: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Rate new offers with a trained model, using the batch's own price bounds and averages.

    Offers whose segment is too small in the batch are kept with no score and labeled overpriced.
    """
    market = Market(batch, [*columns, *MODEL_FEATURES], model.pricing_year)
    if not market.bounds.valid_count:
        raise NoUsableOffersError("The batch has no valid offer to rate.")
    return model.rate(market.targets)


def price_store(
    store: OfferStore,
    output: str,
    top: int = deals.TOP_DEALS,
    pricing_year: int = PRICING_YEAR,
) -> JobResult:
    """Fit the price model, rate the active offers and export them as CSV, best deal first.

    The metrics describe the fit and its data. The ``top_deals``, ``distribution`` and
    ``best_deal`` reports come from the same fit. All are saved with the export. Nothing is
    written if there are no active offers.
    """
    active = active_offers(store.read())
    stored_columns = [name for name in deals.EXPORT_COLUMNS if name in active.columns]
    market = Market(active, [*stored_columns, *FEATURES], pricing_year)
    if not market.bounds.valid_count and active.isEmpty():
        return JobResult(
            "pricing", deals.format_for_export(rate_by_average(market.training))
        )

    model = PriceModel.train(market)
    rated_offers = model.rate(market.training)
    export_rows = deals.format_for_export(rated_offers.drop(*store.missing_columns()))
    export = CsvExport.write(
        export_rows,
        output,
        metrics=model.metrics(market.training),
        summary=deals.summarize_market(market),
        top_deals=deals.top_deals(rated_offers, max(top, 1)),
        distribution=deals.compute_deal_distribution(rated_offers),
    )
    metrics = collect_metrics(export.report("metrics")) | collect_metrics(
        export.report("summary")
    )
    top_deals = export.report("top_deals")
    rank = col("deal_rank")
    reports = {
        "top_deals": top_deals.filter(rank <= top),
        "distribution": export.report("distribution"),
        "best_deal": top_deals.filter(rank == 1),
    }
    return JobResult("pricing", export_rows, metrics, reports, export.path)


def refresh_and_rate(
    store: OfferStore,
    links: DataFrame,
    scraped: DataFrame,
    output: str,
    pricing_year: int = PRICING_YEAR,
) -> JobResult:
    """Apply the backlog, deduplicate, refit the model and export the rated offers.

    Each stage is a no-op if its output is already published, so an interrupted pipeline can
    safely be rerun. ``is_new`` flags the offers inserted by the latest backlog.
    """
    update_result = apply_backlog(store, links, scraped, count=False)
    metrics = update_result.figures | clean_store(store, ordered=False).figures
    version = store.current()
    offers = store.read(version.number)
    if duplicate_count(store.unjudged(version)).first()[0]:
        raise ForecourtError("The store still has repeated URLs after the cleanup.")
    passthrough_columns = ["url", "is_new", "first_seen", "last_seen"]
    rated_offers = rate_active_offers(
        _with_is_new(offers, store), passthrough_columns, pricing_year
    )
    export_columns = [
        *passthrough_columns,
        "brand_model",
        "price",
        "avg_price",
        *RATING_COLUMNS,
    ]
    export_rows = deals.sort_by_value_score(rated_offers.select(*export_columns))
    export = CsvExport.write(export_rows, output)
    return JobResult("refresh and rate", export_rows, metrics, written_to=export.path)


def shortlist_new_deals(
    store: OfferStore,
    searches: DataFrame,
    result_pages: DataFrame,
    offer_pages: DataFrame,
    output: str,
    layout: SiteLayout = DEFAULT_LAYOUT,
    pricing_year: int = PRICING_YEAR,
) -> JobResult:
    """Update from stored pages, deduplicate, refit and export the good deals among new offers."""
    update_result = update_from_pages(
        store, searches, result_pages, offer_pages, layout, count=False
    )
    metrics = update_result.figures | clean_store(store, ordered=False).figures
    passthrough_columns = ["url", "search_url", "title", "location"]
    rated_offers = rate_active_offers(
        _with_is_new(store.read(), store),
        [*passthrough_columns, "is_new"],
        pricing_year,
    )
    shortlist = deals.filter_good_deals(rated_offers.filter("is_new"))
    export_rows = deals.sort_by_value_score(
        shortlist.select(*passthrough_columns, "brand_model", "price", *RATING_COLUMNS)
    )
    export = CsvExport.write(export_rows, output)
    return JobResult(
        "shortlist", export_rows, metrics, update_result.reports, export.path
    )


def _with_is_new(offers: DataFrame, store: OfferStore) -> DataFrame:
    """Flag the offers inserted by the store's latest update."""
    version = store.versions.current()
    if INSERTED_URLS not in version.tables:
        return offers.withColumn("is_new", lit(False))
    inserted_urls = version.read(INSERTED_URLS).withColumn("is_new", lit(True))
    return skew_join(offers, inserted_urls, ["url"]).fillna({"is_new": False})
