"""Reference offer store that applies runs sequentially to an in-memory list of rows."""

from collections import defaultdict
from datetime import datetime

from forecourt.schema import SOURCE_LABELS


def extract_text_columns(attributes) -> dict:
    values_by_label = {
        pair["label"]: pair["value"] for pair in attributes or [] if pair
    }
    return {name: values_by_label.get(label) for name, label in SOURCE_LABELS.items()}


def replay_runs(
    offers: list[dict], runs: list[dict], get_record
) -> tuple[list[dict], list[dict]]:
    """Apply ``runs`` in order and return the final rows and per-run counters.

    ``get_record(run, url)`` returns an offer's text columns, or None if unavailable.
    """
    rows_by_url = defaultdict(list)
    urls_by_search = defaultdict(set)
    counters = []
    for row in offers:
        rows_by_url[row["url"]].append(dict(row))
        urls_by_search[row["search_url"]].add(row["url"])
    for run in runs:
        run_ts = run["run_ts"]
        search_url = run["search_url"]
        new_urls = [url for url in run["urls"] if not rows_by_url[url]]
        scraped_urls = [url for url in new_urls if get_record(run, url)]
        for url in scraped_urls:
            tracking_fields = {
                "row_id": None,
                "url": url,
                "first_seen": run_ts,
                "search_url": search_url,
            }
            rows_by_url[url].append(tracking_fields | get_record(run, url))
            urls_by_search[search_url].add(url)

        listed_rows = [row for url in set(run["urls"]) for row in rows_by_url[url]]
        for row in listed_rows:
            row.update(is_active=True, last_seen=run_ts)

        missing_urls = (
            urls_by_search[search_url] - set(run["urls"]) - {None}
            if run["is_complete"]
            else set()
        )
        newly_inactive_urls = [
            url
            for url in missing_urls
            if any(row["is_active"] for row in rows_by_url[url])
        ]
        for url in missing_urls:
            for row in rows_by_url[url]:
                row.update(is_active=False, last_seen=run_ts)
        counters.append(
            run
            | {
                "total_found": len(run["urls"]),
                "new_offers": len(scraped_urls),
                "failed_scrapes": len(new_urls) - len(scraped_urls),
                "updated_offers": len(listed_rows),
                "refreshed_offers": len(listed_rows) - len(scraped_urls),
                "inactive_offers": len(missing_urls),
                "newly_inactive": len(newly_inactive_urls),
            }
        )
    return [row for rows in rows_by_url.values() for row in rows], counters


def replay_feed(offers, links, scraped_offers) -> tuple[list[dict], list[dict]]:
    runs = {}
    for row in links:
        key = {"run_ts": row["run_ts"], "search_url": row["search_url"]}
        run = runs.setdefault(
            tuple(key.values()), key | {"urls": [], "is_complete": True}
        )
        run["is_complete"] &= row["page_ok"]
        run["urls"] += [] if row["url"] is None else [row["url"]]
    records = {
        (row["run_ts"], row["search_url"], row["url"]): extract_text_columns(
            row["attributes"]
        )
        for row in sorted(scraped_offers, key=lambda row: -row["scrape_id"])
        if row["attributes"]
    }

    def get_record(run, url):
        return records.get((run["run_ts"], run["search_url"], url))

    return replay_runs(offers, [runs[key] for key in sorted(runs)], get_record)


def deduplicate_offers(offers: list[dict]) -> list[dict]:
    """Return one row per URL, preferring active rows, then the latest ``last_seen``.

    Break ties by preferring stored rows over imported ones, then the lowest ID.
    """

    def sort_key(row: dict) -> tuple:
        status_rank = {True: 0, False: 1, None: 2}[row["is_active"]]
        staleness = datetime.max - (row["last_seen"] or datetime.min)
        ids = [row.get(name) or 0 for name in ("row_id", "sheet_id", "record_no")]
        return status_rank, staleness, row.get("sheet_id") is not None, ids

    return list(
        {row["url"]: row for row in sorted(offers, key=sort_key, reverse=True)}.values()
    )
