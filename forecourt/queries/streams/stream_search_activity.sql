SELECT search_url,
       date_trunc('week', run_ts)::DATE AS week_start,
       count(url) AS links,
       count(*) FILTER (url IS NULL AND page_ok) AS empty_pages,
       count(*) FILTER (NOT page_ok) AS failed_pages,
       count(*) FILTER (received_at > run_ts + INTERVAL 24 HOUR) AS late_rows,
       max(run_ts) AS last_run
FROM search_links
GROUP BY 1, 2
