SELECT row_id, url, brand_model, price, avg_price, price / nullif(avg_price, 0) AS price_ratio
FROM kept_offers LEFT JOIN segment_stats USING (brand_model)
