SELECT row_id, url, first_seen,
       coalesce(missed_at, last_seen) AS last_seen,
       CASE WHEN missed_at IS NULL THEN is_active ELSE false END AS is_active,
       search_url,
       missed_at IS NOT NULL AS marked
FROM offers
LEFT JOIN (SELECT url, max(run_ts) AS missed_at FROM missing_urls GROUP BY url) USING (url)
