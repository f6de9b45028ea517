SELECT search_url, url, run_ts
FROM urls_by_search
JOIN (
    SELECT search_url, max(run_ts) AS run_ts FROM search_runs WHERE is_complete GROUP BY search_url
) USING (search_url)
ANTI JOIN run_listings USING (search_url, run_ts, url)
