SELECT url,
       CASE WHEN was_active IS NULL THEN 'added'
            WHEN was_active AND NOT now_active THEN 'deactivated'
            WHEN now_active AND NOT was_active THEN 'reactivated'
            WHEN old_last_seen IS DISTINCT FROM new_last_seen THEN 'restamped' END AS change_kind,
       old_last_seen, new_last_seen
FROM (
    SELECT url, count(*) FILTER (is_active) > 0 AS now_active, max(last_seen) AS new_last_seen
    FROM reconcile_snapshots
    GROUP BY url
)
LEFT JOIN (
    SELECT url, count(*) FILTER (is_active) > 0 AS was_active, max(last_seen) AS old_last_seen
    FROM offers
    GROUP BY url
) USING (url)
WHERE url IS NOT NULL AND change_kind IS NOT NULL
