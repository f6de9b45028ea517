-- Each run and listed URL, with the first later complete run of that search not to list it.
SELECT search_url, url, run_ts, (
    SELECT min(later.run_ts)
    FROM search_runs later
    WHERE later.search_url = listing.search_url AND later.run_ts > listing.run_ts
      AND later.is_complete
      AND NOT list_contains(listing.listed_at, later.run_ts)
) AS gone_at
FROM (
    SELECT *, list(run_ts) OVER (PARTITION BY search_url, url) AS listed_at FROM run_listings
) listing
