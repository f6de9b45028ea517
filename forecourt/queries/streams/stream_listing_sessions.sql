SELECT url, min(run_ts) AS first_listed, max(run_ts) AS last_listed, count(*) AS links
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY url ORDER BY run_ts) AS session_no
    FROM (
        SELECT url, run_ts,
               run_ts > lag(run_ts) OVER (PARTITION BY url ORDER BY run_ts) + INTERVAL 360 HOUR
                   AS after_gap
        FROM search_links
        WHERE url IS NOT NULL
    )
)
GROUP BY url, session_no
