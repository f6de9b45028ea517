-- The stored rows and those that the feed inserts, each with the turn from which it exists.
WITH insertions AS (
    SELECT *
    FROM run_listings
    JOIN offers_from_records USING (url, search_url, run_ts)
    ANTI JOIN offers USING (url)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY turn, scrape_id) = 1
)
SELECT *, 0 AS since FROM offers
UNION ALL BY NAME
SELECT * EXCLUDE (run_ts, turn, is_latest, links, scrape_id),
       run_ts AS first_seen, turn AS since, unnest(range(links)) AS copy_no
FROM insertions
