SELECT row_id, url, brand_model, price, avg_price,
       100 * (1 - price_ratio) AS value_score,
       avg_price - price AS savings_pln,
       CASE WHEN value_score >= 15 THEN 'Excellent Deal'
            WHEN value_score >= 8 THEN 'Good Deal'
            WHEN value_score >= -5 THEN 'Fair Price'
            WHEN value_score >= -15 THEN 'Slightly Overpriced'
            ELSE 'Overpriced' END AS deal_category
FROM training_offers
