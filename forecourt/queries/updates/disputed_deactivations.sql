SELECT url, deactivated_at, count(*) AS listing_searches, max(run_ts) AS last_listed
FROM run_listings
JOIN (
    SELECT url, max(last_seen) AS deactivated_at
    FROM reconcile_snapshots
    GROUP BY url
    HAVING count(*) FILTER (is_active) = 0
) USING (url)
WHERE is_latest
GROUP BY url, deactivated_at
