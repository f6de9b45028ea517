WITH listed AS (
    SELECT url, min(search_url) AS finder FROM run_listings WHERE is_latest GROUP BY url
),
swept AS (
    SELECT DISTINCT url, true AS is_swept
    FROM offers JOIN search_runs USING (search_url)
    WHERE is_latest AND is_complete
),
inserted AS (
    SELECT * REPLACE (finder AS search_url), (SELECT max(run_ts) FROM search_runs) AS first_seen
    FROM offers_from_records JOIN listed USING (url) ANTI JOIN offers USING (url)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY scrape_id DESC) = 1
)
SELECT row_id, url, first_seen,
       CASE WHEN listed.finder IS NOT NULL OR is_swept THEN (SELECT max(run_ts) FROM search_runs)
            ELSE last_seen END AS last_seen,
       CASE WHEN listed.finder IS NOT NULL THEN true WHEN is_swept THEN false
            ELSE is_active END AS is_active,
       search_url,
       title, price_raw, currency, brand, model, year_raw, mileage_raw, engine_capacity_raw,
       power_raw, fuel, gearbox, body, location, description, price_details
FROM (SELECT * FROM offers UNION ALL BY NAME SELECT * FROM inserted)
LEFT JOIN listed USING (url)
LEFT JOIN swept USING (url)
