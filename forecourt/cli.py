"""Track and price used-car offers with Apache Spark."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from forecourt import schema
from forecourt.errors import ForecourtError
from forecourt.operators.integrity import assign_new_row_ids
from forecourt.operators.inventory import active_offers
from forecourt.operators.records import offers_from_records
from forecourt.pages import audit
from forecourt.pages.layout import DEFAULT_LAYOUT, SiteLayout
from forecourt.pages.results import request_now
from forecourt.plans import (
    backfill,
    export,
    maintenance,
    merges,
    modelling,
    pricing,
    update,
)
from forecourt.plans.result import JobResult
from forecourt.pricing import deals
from forecourt.pricing.brands import BrandModels
from forecourt.pricing.curved import CurvedPriceModel
from forecourt.pricing.features import MODEL_FEATURES, PRICING_YEAR
from forecourt.pricing.market import Market
from forecourt.pricing.model import RATING_COLUMNS, PriceModel
from forecourt.queries.catalog import all_queries
from forecourt.session import build_session
from forecourt.sources.exports import MAX_SHEET_COLUMNS, CsvExport
from forecourt.sources.sheets import read_sheet_files
from forecourt.sources.store import OfferStore
from forecourt.sources.tables import read_table
from forecourt.sources.workbooks import read_workbook_files
from forecourt.streaming.feeds import watch_folder
from forecourt.streaming.job import StreamJob
from forecourt.streaming.links import FetchQueue, ListingSessions, SearchActivity
from forecourt.streaming.pages import OfferDetails
from forecourt.streaming.records import DealAlerts, RecordIngestion, SegmentPrices
from forecourt.streaming.store import StoreReconciler

_INPUT_SCHEMAS = {
    "links": schema.SEARCH_LINKS,
    "records": schema.SCRAPED_OFFERS,
    "searches": schema.CRAWLS,
    "result_pages": schema.FETCHES,
    "offer_pages": schema.FETCHES,
}

_MODEL_KINDS = {
    "linear": PriceModel,
    "curved": CurvedPriceModel,
    "per-brand": BrandModels,
}

_CLI_OPTIONS = {
    "--store": {"required": True, "help": "location of the offer store"},
    "--seed": {"help": "Parquet table of offers with which a new store starts"},
    "--output": {
        "required": True,
        "help": "folder that receives a new version of the output",
    },
    "--model": {"required": True, "help": "location of the saved price model"},
    "--kind": {
        "choices": _MODEL_KINDS,
        "default": "linear",
        "help": "kind of price model",
    },
    "--links": {"required": True, "help": "Parquet feed of search links"},
    "--records": {"required": True, "help": "Parquet feed of scraped records"},
    "--result-pages": {
        "required": True,
        "help": "Parquet table of fetched result pages",
    },
    "--offer-pages": {"required": True, "help": "Parquet table of fetched offer pages"},
    "search_urls": {"nargs": "*", "help": "the searches to update now"},
    "--searches": {
        "help": "Parquet table of timed search requests, instead of search URLs"
    },
    "--layout": {
        "help": 'JSON file of changed selectors, such as {"title": {"tag": "h2"}}'
    },
    "--map-links": {
        "help": "how the address of the link that names an offer's town begins"
    },
    "--workers": {
        "type": int,
        "default": audit.WORKERS,
        "help": "fetches allowed at a time",
    },
    "--pause": {
        "type": float,
        "default": audit.PAUSE_SECONDS,
        "help": "seconds between fetches",
    },
    "--max-columns": {
        "type": int,
        "help": f"refuse wider sheets; Excel opens {MAX_SHEET_COLUMNS}",
    },
    "files": {
        "help": "CSV file, folder or pattern, or a file or pattern ending in .xlsx"
    },
    "location": {"help": "a store or output folder"},
    "--dry-run": {"action": "store_true", "help": "only show what would be removed"},
    "--include-inactive": {
        "action": "store_true",
        "help": "export vanished offers too",
    },
    "--latest-only": {
        "action": "store_true",
        "help": "apply only each search's latest run",
    },
    "--number-rows": {"action": "store_true", "help": "give inserted rows a row_id"},
    "--old": {"type": int, "required": True, "help": "version number; 0 is the seed"},
    "--new": {"type": int, "help": "version number (default: the current one)"},
    "--top": {
        "type": int,
        "default": deals.TOP_DEALS,
        "help": "number of top deals to show",
    },
    "--pricing-year": {
        "type": int,
        "default": PRICING_YEAR,
        "help": "year from which ages count",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of the queries below",
    },
    "--data": {
        "required": True,
        "help": "folder of input tables; 'offers' may be a store",
    },
    "--save": {"help": "new folder in which to save the result as Parquet"},
}
_STORE_OPTIONS = ("--store", "--seed")
_LAYOUT_OPTIONS = ("--layout", "--map-links")
_PAGE_OPTIONS = (
    "search_urls",
    "--searches",
    "--result-pages",
    "--offer-pages",
    *_LAYOUT_OPTIONS,
)


class CommandContext:
    """Parsed arguments and input tables for a single CLI invocation."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    @cached_property
    def store(self) -> OfferStore:
        return OfferStore(self.spark, self.args.store, self.args.seed)

    @cached_property
    def layout(self) -> SiteLayout:
        layout = DEFAULT_LAYOUT
        prefix = self.args.map_links
        if self.args.layout:
            try:
                layout = layout.changed(
                    **json.loads(Path(self.args.layout).read_text("utf-8"))
                )
            except (AttributeError, TypeError, ValueError) as error:
                raise ForecourtError(
                    f"{self.args.layout} is no valid layout: {error}"
                ) from error
        return layout.changed(location={"text": prefix}) if prefix else layout

    def table(self, option: str) -> DataFrame:
        return read_table(
            self.spark, getattr(self.args, option), _INPUT_SCHEMAS[option]
        )

    def crawl(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the search requests, result pages and offer pages."""
        urls = self.args.search_urls
        if bool(urls) == bool(self.args.searches):
            raise ForecourtError("Give either search URLs or --searches.")
        searches = request_now(self.spark, urls) if urls else self.table("searches")
        return searches, self.table("result_pages"), self.table("offer_pages")

    def market(self, *columns: str) -> Market:
        active_df = active_offers(self.store.read())
        return Market(active_df, [*columns, *MODEL_FEATURES], self.args.pricing_year)

    def follow(self, job: StreamJob, option: str) -> JobResult:
        stream = watch_folder(
            self.spark, getattr(self.args, option), _INPUT_SCHEMAS[option]
        )
        job.start(stream, self.args.every).awaitTermination()
        return JobResult(
            self.args.command, job.result(), written_to=job.versions.location
        )


Command = Callable[[CommandContext], JobResult]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, options
        return command

    return register


@_register_command("update", *_STORE_OPTIONS, *_PAGE_OPTIONS)
def _update(run: CommandContext) -> JobResult:
    """Update the store from the stored pages of some searches."""
    return update.update_from_pages(run.store, *run.crawl(), run.layout)


@_register_command("backfill", *_STORE_OPTIONS, "--offer-pages", *_LAYOUT_OPTIONS)
def _backfill(run: CommandContext) -> JobResult:
    """Fill the store's missing texts by reading its pages again."""
    return backfill.backfill_store(run.store, run.table("offer_pages"), run.layout)


@_register_command(
    "audit", *_STORE_OPTIONS, "--result-pages", "--offer-pages", "--workers", "--pause"
)
def _audit(run: CommandContext) -> JobResult:
    """Check the fetch log for needless fetches and too high a request rate."""
    pages = map(run.table, ("result_pages", "offer_pages"))
    args = run.args
    hourly_df = audit.audit_fetches(run.store.read(), *pages, args.workers, args.pause)
    return JobResult("audit", hourly_df.orderBy("hour_start"))


@_register_command(
    "reconcile", *_STORE_OPTIONS, "--links", "--records", "--latest-only"
)
def _reconcile(run: CommandContext) -> JobResult:
    """Update the store from the feed of links and records."""
    job = merges.apply_latest_batch if run.args.latest_only else update.apply_backlog
    return job(run.store, run.table("links"), run.table("records"))


@_register_command("add", *_STORE_OPTIONS, "--records")
def _add(run: CommandContext) -> JobResult:
    """Only insert the scraped offers that the store lacks."""
    return merges.add_new_offers(run.store, run.table("records"))


@_register_command("refresh", *_STORE_OPTIONS, "--links")
def _refresh(run: CommandContext) -> JobResult:
    """Only mark the listed offers as seen and active."""
    return merges.update_existing(run.store, run.table("links"))


@_register_command("deactivate", *_STORE_OPTIONS, "--links")
def _deactivate(run: CommandContext) -> JobResult:
    """Only mark the vanished offers as inactive."""
    return merges.mark_inactive(run.store, run.table("links"))


@_register_command("stats", *_STORE_OPTIONS)
def _stats(run: CommandContext) -> JobResult:
    """Count the offers and searches in the store."""
    return maintenance.compute_store_statistics(run.store)


@_register_command("verify", *_STORE_OPTIONS)
def _verify(run: CommandContext) -> JobResult:
    """List repeated URLs and broken rows."""
    return maintenance.verify_store(run.store)


@_register_command("cleanup", *_STORE_OPTIONS, "--dry-run")
def _cleanup(run: CommandContext) -> JobResult:
    """Keep only the best row of each URL."""
    job = maintenance.preview_cleanup if run.args.dry_run else maintenance.clean_store
    return job(run.store)


@_register_command("save", *_STORE_OPTIONS, "--number-rows")
def _save(run: CommandContext) -> JobResult:
    """Rewrite the store in full, most recently seen offers first."""
    offers_with_ids = (
        assign_new_row_ids(run.store.read()) if run.args.number_rows else None
    )
    return maintenance.save_store(run.store, offers_with_ids)


@_register_command("diff", *_STORE_OPTIONS, "--old", "--new")
def _diff(run: CommandContext) -> JobResult:
    """List what changed between two store versions."""
    return maintenance.compare_versions(run.store, run.args.old, run.args.new)


@_register_command("import", *_STORE_OPTIONS, "files")
def _import(run: CommandContext) -> JobResult:
    """Merge old store files, CSV or Excel, into the store."""
    reader = (
        read_workbook_files
        if run.args.files.lower().endswith(".xlsx")
        else read_sheet_files
    )
    return maintenance.merge_sheets(run.store, reader(run.spark, run.args.files))


@_register_command("obsolete", "location")
def _list_obsolete_files(run: CommandContext) -> JobResult:
    """List the old files of a store or output that its current version does not need."""
    return maintenance.list_obsolete_paths(run.spark, run.args.location)


@_register_command("export", *_STORE_OPTIONS, "--output", "--include-inactive")
def _export(run: CommandContext) -> JobResult:
    """Export the active offers as CSV."""
    return export.export_offers(run.store, run.args.output, run.args.include_inactive)


@_register_command("export-wide", *_STORE_OPTIONS, "--output", "--max-columns")
def _export_wide(run: CommandContext) -> JobResult:
    """Export all offers as CSV, with one column per attribute."""
    return export.export_wide_sheet(run.store, run.args.output, run.args.max_columns)


@_register_command("pricing", *_STORE_OPTIONS, "--output", "--top", "--pricing-year")
def _pricing(run: CommandContext) -> JobResult:
    """Fit the price model, rate the active offers and export them."""
    return pricing.price_store(
        run.store, run.args.output, run.args.top, run.args.pricing_year
    )


@_register_command("train", *_STORE_OPTIONS, "--model", "--kind", "--pricing-year")
def _train(run: CommandContext) -> JobResult:
    """Fit a price model and save it."""
    if run.args.kind == "per-brand":
        return modelling.train_brand_models(
            run.store.read(), run.args.model, run.args.pricing_year
        )
    if run.args.kind == "curved":
        return modelling.train_curved_model(run.market("row_id", "url"), run.args.model)
    return modelling.train_model(run.market(), run.args.model)


@_register_command("rate", "--model", "--kind", "--records", "--output")
def _rate(run: CommandContext) -> JobResult:
    """Rate scraped records with a saved model and export them."""
    batch = offers_from_records(run.table("records"))
    id_columns = ["scrape_id", "url"]
    model = _MODEL_KINDS[run.args.kind].load(run.spark, run.args.model)
    is_per_brand = isinstance(model, BrandModels)
    rated_df = (
        model.rate(batch)
        if is_per_brand
        else pricing.rate_batch(model, batch, id_columns)
    )
    output_columns = [
        *id_columns,
        "brand_model",
        *MODEL_FEATURES,
        "price",
        *RATING_COLUMNS,
    ]
    result_df = deals.sort_by_value_score(rated_df.select(*output_columns))
    return JobResult(
        "rate", result_df, written_to=CsvExport.write(result_df, run.args.output).path
    )


@_register_command(
    "routine", *_STORE_OPTIONS, "--links", "--records", "--output", "--pricing-year"
)
def _routine(run: CommandContext) -> JobResult:
    """Reconcile, clean up, refit and export the rated market."""
    feed = run.table("links"), run.table("records")
    return pricing.refresh_and_rate(
        run.store, *feed, run.args.output, run.args.pricing_year
    )


@_register_command(
    "shortlist", *_STORE_OPTIONS, *_PAGE_OPTIONS, "--output", "--pricing-year"
)
def _shortlist(run: CommandContext) -> JobResult:
    """Update from pages and export the good deals among the new offers."""
    output = run.args.output
    year = run.args.pricing_year
    return pricing.shortlist_new_deals(
        run.store, *run.crawl(), output, run.layout, year
    )


@_register_command("follow-store", *_STORE_OPTIONS, "--links", "--records", "--every")
def _stream_store(run: CommandContext) -> JobResult:
    """Keep the store in step with a folder of links."""
    return run.follow(StoreReconciler(run.store, lambda: run.table("records")), "links")


@_register_command("follow-queue", *_STORE_OPTIONS, "--links", "--output", "--every")
def _stream_queue(run: CommandContext) -> JobResult:
    """Queue each unknown URL once."""
    return run.follow(FetchQueue(run.spark, run.args.output, run.store.read()), "links")


@_register_command("follow-activity", "--links", "--output", "--every")
def _stream_activity(run: CommandContext) -> JobResult:
    """Keep weekly counts of the feed per search."""
    return run.follow(SearchActivity(run.spark, run.args.output), "links")


@_register_command("follow-sessions", "--links", "--output", "--every")
def _stream_sessions(run: CommandContext) -> JobResult:
    """Keep the periods in which each offer is seen."""
    return run.follow(ListingSessions(run.spark, run.args.output), "links")


@_register_command("follow-records", "--records", "--output", "--every")
def _stream_records(run: CommandContext) -> JobResult:
    """Land scraped records once each, and quarantine the failed ones."""
    return run.follow(RecordIngestion(run.spark, run.args.output), "records")


@_register_command(
    "follow-prices", "--records", "--output", "--pricing-year", "--every"
)
def _stream_prices(run: CommandContext) -> JobResult:
    """Keep running price statistics per brand and model."""
    return run.follow(
        SegmentPrices(run.spark, run.args.output, run.args.pricing_year), "records"
    )


@_register_command(
    "follow-deals",
    *_STORE_OPTIONS,
    "--records",
    "--output",
    "--pricing-year",
    "--every",
)
def _stream_deals(run: CommandContext) -> JobResult:
    """Raise an alert for each scraped good deal."""
    job = DealAlerts(run.spark, run.args.output, lambda: PriceModel.train(run.market()))
    return run.follow(job, "records")


@_register_command(
    "follow-pages", "--offer-pages", "--output", "--every", *_LAYOUT_OPTIONS
)
def _stream_pages(run: CommandContext) -> JobResult:
    """Keep the details of each offer's newest page."""
    return run.follow(
        OfferDetails(run.spark, run.args.output, run.layout), "offer_pages"
    )


@_register_command("query", "name", "--data", "--save")
def _query(run: CommandContext) -> JobResult:
    """Run any named query over a data folder."""
    result_df = all_queries()[run.args.name](run.spark, run.args.data)
    if run.args.save:
        result_df.write.parquet(run.args.save)
        result_df = run.spark.read.parquet(run.args.save)
    return JobResult(run.args.name, result_df, written_to=run.args.save)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("forecourt").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        result = _COMMANDS[args.command][0](CommandContext(spark, args))
    except (ForecourtError, FileNotFoundError) as error:
        print(f"forecourt: {error}", file=sys.stderr)
        return 1
    _show_result(result, max(args.show, getattr(args, "top", 0)), args.width)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_CLI_OPTIONS[option])
        subparser.add_argument(
            "--show", type=int, default=10, help="rows of each table to print"
        )
        subparser.add_argument(
            "--width", type=int, default=60, help="characters per cell; 0 for all"
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit has not set one"
        )
        subparser.add_argument(
            "--verbose", action="store_true", help="log each stage's figures"
        )
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    subparsers.choices["query"].epilog = "queries:\n" + "\n".join(
        f"  {name:24}{query.__doc__}" for name, query in all_queries().items()
    )
    return parser


def _show_result(result: JobResult, num_rows: int, width: int) -> None:
    tables = {result.job: result.rows, **result.reports} if num_rows else {}
    for title, table in tables.items():
        print(title)
        table.show(num_rows, truncate=width)
    for name, value in result.figures.items():
        print(f"{name}: {value}")
    if result.written_to:
        print(f"written to {result.written_to}")
