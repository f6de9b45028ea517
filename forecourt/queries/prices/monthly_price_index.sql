WITH kept AS (
    SELECT *, quantile_cont(price, 0.25) OVER () AS q1, quantile_cont(price, 0.75) OVER () AS q3
    FROM parsed_offers
    WHERE is_sane
    QUALIFY price BETWEEN q1 - (q3 - q1) AND q3 + (q3 - q1)
),
ratios AS (
    SELECT first_seen, price, price / nullif(round_even(avg(price) OVER segment, 0), 0) AS ratio
    FROM kept
    WHERE brand_model IS NOT NULL
    WINDOW segment AS (PARTITION BY brand_model)
    QUALIFY count(*) OVER segment >= 3
),
months AS (
    SELECT date_trunc('month', first_seen)::DATE AS month_start,
           count(*) AS offer_count,
           median(price) AS median_price,
           100 * avg(ratio) AS price_index
    FROM ratios
    WHERE ratio IS NOT NULL AND first_seen IS NOT NULL
    GROUP BY 1
)
SELECT months.*, months.price_index / previous.price_index AS month_on_month
FROM months
LEFT JOIN months previous ON previous.month_start = months.month_start - INTERVAL 1 MONTH
