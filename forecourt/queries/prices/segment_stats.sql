SELECT brand_model, count(*) AS offer_count, round_even(avg(price), 0) AS avg_price
FROM kept_offers
WHERE brand_model IS NOT NULL
GROUP BY brand_model
HAVING count(*) >= 3
