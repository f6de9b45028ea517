-- Every time a run refreshes or deactivates a URL, with the URL's state just before.
WITH stored AS (
    SELECT url, min(since) AS since, count(*) AS copies,
           coalesce(bool_or(is_active), false) AS starts_active
    FROM reconciled_rows
    GROUP BY url
),
touches AS (
    SELECT url, turn, run_ts, true AS listed
    FROM run_listings JOIN stored USING (url)
    WHERE since <= turn
    UNION
    SELECT url, turn, run_ts, false
    FROM reconciled_rows
    JOIN search_runs USING (search_url)
    ANTI JOIN run_listings USING (url, turn)
    WHERE is_complete AND since <= turn
)
SELECT url, turn, run_ts, listed, copies, since,
       coalesce(lag(listed) OVER (PARTITION BY url ORDER BY turn), starts_active) AS was_active
FROM touches JOIN stored USING (url)
