-- The runs of the feed, numbered in the order in which they take effect.
SELECT search_url, run_ts,
       bool_and(page_ok) AS is_complete,
       count(url) AS total_found,
       row_number() OVER (ORDER BY run_ts, search_url) AS turn,
       run_ts = max(run_ts) OVER (PARTITION BY search_url) AS is_latest
FROM search_links
GROUP BY search_url, run_ts
