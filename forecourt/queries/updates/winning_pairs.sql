-- The last pair of each non-null label in each try.
SELECT scrape_id, pair.label AS label, pair.value AS value
FROM (
    SELECT scrape_id, unnest(attributes) AS pair, generate_subscripts(attributes, 1) AS pair_no
    FROM scraped_offers
)
WHERE pair.label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY scrape_id, pair.label ORDER BY pair_no DESC) = 1
