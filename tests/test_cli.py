"""End-to-end CLI tests using the smallest dataset."""

import pytest

from forecourt.cli import main
from forecourt.operators.counters import COUNTERS
from forecourt.sources.exports import CsvExport
from forecourt.sources.store import OfferStore


@pytest.fixture
def run(spark, tmp_path, data_root, capsys):
    """Return a CLI runner that expands ``{in}`` and ``{out}`` to the data and temp directories."""

    def run_command(line: str, status: int = 0) -> str:
        paths = {"in": data_root / "sf0.001", "out": tmp_path}
        assert main([arg.format_map(paths) for arg in line.split()]) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


STORE_ARGS = "--store {out}/store --seed {in}/offers.parquet"
LINKS_ARGS = "--links {in}/search_links.parquet"
RECORDS_ARGS = "--records {in}/scraped_offers.parquet"
PAGES_ARGS = (
    "--result-pages {in}/result_pages.parquet --offer-pages {in}/offer_pages.parquet"
)


def test_store_lifecycle(run, spark, tmp_path):
    assert "total_offers" in run("stats --store {in}/offers.parquet")
    reconcile_output = run(f"reconcile {STORE_ARGS} {LINKS_ARGS} {RECORDS_ARGS}")
    assert all(f"{name}: " in reconcile_output for name in ("applied_runs", *COUNTERS))
    assert "duplicated_urls: 0" not in run("verify --store {out}/store")
    assert "written to" not in run("cleanup --store {out}/store --dry-run")
    assert "v000002" in run("cleanup --store {out}/store")
    assert "duplicated_urls: 0" in run("verify --store {out}/store")
    assert "added" in run(f"diff {STORE_ARGS} --old 0 --show 500")
    assert "deal_rank" in run(
        "pricing --store {out}/store --output {out}/rated --top 3"
    )
    export_output = run(
        "export --store {out}/store --output {out}/csv --include-inactive"
    )
    run("import --store {out}/copy {out}/csv/v000001/sheets")
    row_count = OfferStore(spark, tmp_path / "store").read().count()
    assert f"exported_rows: {row_count}" in export_output
    assert CsvExport.latest(spark, f"{tmp_path}/csv").read().count() == row_count
    assert OfferStore(spark, tmp_path / "copy").read().count() == pytest.approx(
        row_count, abs=1
    )


def test_update_by_search_url_then_backfill_and_audit(run, spark, tmp_path, data_root):
    searches = spark.read.parquet(
        str(data_root / "sf0.001" / "crawl_searches.parquet")
    ).collect()
    urls = " ".join(row.search_url for row in searches)
    (tmp_path / "layout.json").write_text('{"title": {"tag": "h6"}}')
    wrong_layout_args = (
        "--layout {out}/layout.json --map-links https://elsewhere.example/"
    )
    update_output = run(
        f"update {urls} --store {{out}}/store {PAGES_ARGS} {wrong_layout_args} --show 0"
    )
    assert "duration_seconds" in update_output
    store = OfferStore(spark, tmp_path / "store")
    assert store.read().select("last_seen", "title", "location").distinct().count() == 1
    run("backfill --store {out}/store --offer-pages {in}/offer_pages.parquet --show 0")
    assert store.read().select("title", "location").distinct().count() > 9
    assert "over_limit" in run(
        f"audit --store {{out}}/store {PAGES_ARGS} --workers 1 --pause 0.5"
    )


@pytest.mark.parametrize("kind", ["linear", "curved", "per-brand"])
def test_train_and_rate_as_separate_commands(run, kind):
    rate_command = (
        f"rate --model {{out}}/model {RECORDS_ARGS} --output {{out}}/rated --kind"
    )
    metric_name = "curved_mae" if kind == "curved" else "r2"
    assert metric_name in run(f"train {STORE_ARGS} --model {{out}}/model --kind {kind}")
    assert "Excellent Deal" in run(f"{rate_command} {kind}")
    other_kind = "curved" if kind == "linear" else "linear"
    assert "holds no price model" in run(f"{rate_command} {other_kind}", status=1)


def test_queries_run_on_live_store_after_assigning_row_ids(run, spark, tmp_path):
    run(f"add --store {{out}}/offers --seed {{in}}/offers.parquet {RECORDS_ARGS}")
    row_count = OfferStore(spark, tmp_path / "offers").read().count()
    assert f"{row_count}|" in run("query offer_stats --data {out}")
    assert "--number-rows" in run("query comparable_offers --data {out}", status=1)
    run("save --store {out}/offers --number-rows --show 0")
    assert "other_price" in run("query comparable_offers --data {out}")


def test_missing_paths_are_reported(run, caplog):
    assert "holds no Parquet table" in run(
        f"refresh {STORE_ARGS} --links {{out}}/typo", status=1
    )
    run("verify --store {out}/typo")
    assert "starting with none" in caplog.text


@pytest.mark.parametrize(
    "line",
    [
        f"add {STORE_ARGS} {RECORDS_ARGS}",
        f"refresh {STORE_ARGS} {LINKS_ARGS}",
        f"deactivate {STORE_ARGS} {LINKS_ARGS}",
        f"reconcile {STORE_ARGS} {LINKS_ARGS} {RECORDS_ARGS} --latest-only",
        f"save {STORE_ARGS}",
        f"export-wide {STORE_ARGS} --output {{out}}/csv",
        f"routine {STORE_ARGS} {LINKS_ARGS} {RECORDS_ARGS} --output {{out}}/csv",
        f"shortlist {STORE_ARGS} --searches {{in}}/crawl_searches.parquet {PAGES_ARGS} --output {{out}}/csv",
        "query segment_stats --data {in} --save {out}/segments",
    ],
    ids=lambda line: line.split()[0],
)
def test_batch_commands_write_output(run, line):
    assert "written to" in run(f"{line} --show 0")


@pytest.mark.parametrize(
    ("line", "feed"),
    [
        (f"follow-store {STORE_ARGS} {RECORDS_ARGS} --links", "search_links"),
        (f"follow-queue {STORE_ARGS} --output {{out}}/x --links", "search_links"),
        ("follow-activity --output {out}/x --links", "search_links"),
        ("follow-sessions --output {out}/x --links", "search_links"),
        ("follow-records --output {out}/x --records", "scraped_offers"),
        ("follow-prices --output {out}/x --records", "scraped_offers"),
        (f"follow-deals {STORE_ARGS} --output {{out}}/x --records", "scraped_offers"),
        ("follow-pages --output {out}/x --offer-pages", "offer_pages"),
    ],
    ids=lambda text: text.split()[0],
)
def test_streaming_commands_process_input_directory(
    run, tmp_path, data_root, line, feed
):
    (tmp_path / "inbox").mkdir()
    content = (data_root / "sf0.001" / f"{feed}.parquet").read_bytes()
    (tmp_path / "inbox" / "first.parquet").write_bytes(content)
    assert "written to" in run(f"{line} {{out}}/inbox --show 1")


def test_user_errors_exit_with_message_instead_of_traceback(run):
    assert "either search URLs or" in run(
        f"update --store {{out}}/store {PAGES_ARGS}", status=1
    )
    assert "no price model" in run(
        f"rate --model {{out}}/m {RECORDS_ARGS} --output {{out}}/r", status=1
    )
