"""Store maintenance jobs: statistics, integrity checks, cleanup, saving and legacy sheet imports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    asc_nulls_last,
    col,
    lit,
    zeroifnull,
)

from forecourt.distributed.keyed import skew_join
from forecourt.distributed.ordered import total_before
from forecourt.operators import integrity, inventory
from forecourt.plans.result import JobResult, collect_metrics
from forecourt.schema import LONG
from forecourt.sources.scratch import materialize
from forecourt.sources.sheets import parse_sheet_offers, unreadable_sheets
from forecourt.sources.store import OfferStore
from forecourt.sources.tables import repartition_small_input
from forecourt.sources.versions import VersionedFolder


def compute_store_statistics(store: OfferStore) -> JobResult:
    """Count the offers and tracked searches; the ``searches`` report has per-search counts."""
    offers = store.read()
    reports = {"searches": inventory.search_stats(offers)}
    return JobResult("statistics", inventory.offer_stats(offers), reports=reports)


def verify_store(store: OfferStore) -> JobResult:
    """Report duplicate URLs and rows with invalid tracking columns. Read-only."""
    offers = store.read()
    metrics = collect_metrics(integrity.verify_summary(offers))
    reports = {"violations": integrity.find_violations(offers)}
    return JobResult("verify", integrity.duplicate_report(offers), metrics, reports)


def preview_cleanup(store: OfferStore) -> JobResult:
    """Report what ``clean_store`` would remove. Read-only."""
    offers = store.read()
    metrics = collect_metrics(integrity.duplicate_count(offers))
    return JobResult("cleanup preview", integrity.cleanup_preview(offers), metrics)


def clean_store(store: OfferStore, ordered: bool = True) -> JobResult:
    """Deduplicate by URL, keeping the best row. A store without duplicates is not rewritten.

    If ``ordered`` is False, the output is not sorted by ``last_seen``, and only rows with
    duplicate URLs are shuffled.
    """
    version = store.current()
    offers = store.read(version.number)
    raw_offers = store.unjudged(version)
    duplicate_urls = materialize(
        integrity.find_duplicate_urls(raw_offers), "repeated-urls"
    )
    removed_count = zeroifnull(F.sum(col("copies") - 1))
    metrics = collect_metrics(duplicate_urls.agg(removed_count.alias("removed_rows")))
    if not metrics["removed_rows"]:
        return JobResult("cleanup", offers, metrics)
    with store.draft() as draft:
        if ordered:
            store.write_offers(
                draft, integrity.drop_known_duplicates(offers, duplicate_urls), ordered
            )
        else:
            status_updates = store.verdicts(version, near=duplicate_urls)
            store.write_unjudged(
                draft,
                integrity.drop_known_duplicates(
                    raw_offers, duplicate_urls, status_updates
                ),
            )
    return JobResult(
        "cleanup", store.read(draft.number), metrics, written_to=draft.path
    )


def save_store(store: OfferStore, offers: DataFrame | None = None) -> JobResult:
    """Save ``offers`` (by default the store's current rows), most recently seen first.

    The returned rows include ``place``, their 1-based position across the saved files.
    """
    offers = store.read() if offers is None else offers
    with store.draft() as draft:
        saved_offers = store.write_offers(draft, offers, ordered=True)
    with_metadata = saved_offers.select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    file_counts = with_metadata.groupBy("file_name").count()
    file_counts = total_before(
        file_counts, [], ["file_name"], col("count"), "rows_before"
    )
    row_number = (col("rows_before") + col("row_index") + 1).alias("place")
    numbered_offers = skew_join(with_metadata, file_counts, ["file_name"]).select(
        row_number, *saved_offers.columns
    )
    return JobResult("save", numbered_offers, written_to=draft.path)


def load_sheets(sheets: DataFrame, output: str) -> JobResult:
    """Write the sheets' rows as a table in the store's schema; report the unreadable sheets."""
    sheets = repartition_small_input(sheets)
    null_row_id = lit(None).cast(LONG).alias("row_id")
    with VersionedFolder(sheets.sparkSession, output).draft() as draft:
        unreadable = draft.write("unreadable_sheets", unreadable_sheets(sheets))
        loaded_offers = draft.write(
            "offers", parse_sheet_offers(sheets, unreadable).select(null_row_id, "*")
        )
    metrics = {"unreadable_sheets": unreadable.count()}
    return JobResult(
        "load sheets",
        loaded_offers,
        metrics,
        {"unreadable_sheets": unreadable},
        draft.path,
    )


def merge_sheets(store: OfferStore, sheets: DataFrame) -> JobResult:
    """Union the store with the sheets and keep the best row per URL; stored rows win ties.

    In the result, ``sheet_id`` and ``record_no`` identify the rows that came from a sheet.
    """
    sheets = repartition_small_input(sheets)
    offers = store.read()
    tiebreakers = [
        asc_nulls_first("sheet_id"),
        asc("record_no"),
        asc_nulls_last("row_id"),
    ]
    with store.draft() as draft:
        unreadable = draft.write("unreadable_sheets", unreadable_sheets(sheets))
        all_offers = offers.unionByName(
            parse_sheet_offers(sheets, unreadable), allowMissingColumns=True
        )
        deduplicated = integrity.dedupe_offers(all_offers, tiebreakers)
        merged_offers = store.write_offers(
            draft, deduplicated, extra=("sheet_id", "record_no")
        )
    metrics = {"unreadable_sheets": unreadable.count()}
    return JobResult(
        "merge sheets",
        merged_offers,
        metrics,
        {"unreadable_sheets": unreadable},
        draft.path,
    )


def compare_versions(store: OfferStore, old: int, new: int | None = None) -> JobResult:
    """List the URLs that changed between two versions; ``new`` defaults to the current one."""
    return JobResult(
        "compare versions", inventory.version_diff(store.read(old), store.read(new))
    )


def list_obsolete_paths(spark: SparkSession, location: str) -> JobResult:
    """List each ``path`` referenced only by earlier versions at ``location``. Deletes nothing."""
    paths = [(path,) for path in VersionedFolder(spark, location).obsolete_paths()]
    return JobResult(
        "obsolete", spark.createDataFrame(paths, "path string"), {"paths": len(paths)}
    )
