-- Each run with each URL that it lists.
SELECT search_url, run_ts, turn, is_latest, url, count(*) AS links
FROM search_links JOIN search_runs USING (search_url, run_ts)
WHERE url IS NOT NULL
GROUP BY ALL
