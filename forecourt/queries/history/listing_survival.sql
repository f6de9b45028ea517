WITH lives AS (
    SELECT brand, days_listed, gone_at
    FROM listing_lifetimes JOIN offers_from_records USING (url) ANTI JOIN offers USING (url)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY scrape_id) = 1
),
steps AS (
    SELECT brand, days_listed,
           (SELECT count(*) FROM lives longer
            WHERE longer.brand = lives.brand AND longer.days_listed >= lives.days_listed) AS at_risk,
           count(*) AS gone
    FROM lives
    WHERE brand IS NOT NULL AND gone_at IS NOT NULL
    GROUP BY brand, days_listed
)
SELECT *, product(1 - gone / at_risk) OVER (PARTITION BY brand ORDER BY days_listed) AS survival
FROM steps
