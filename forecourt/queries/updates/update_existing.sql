SELECT row_id, url, first_seen,
       coalesce(listed_at, last_seen) AS last_seen,
       CASE WHEN listed_at IS NULL THEN is_active ELSE true END AS is_active,
       search_url,
       listed_at IS NOT NULL AS updated
FROM offers
LEFT JOIN (SELECT url, max(run_ts) AS listed_at FROM search_links GROUP BY url) USING (url)
