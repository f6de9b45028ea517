SELECT search_url,
       CASE WHEN is_active IS NOT true THEN 'not_active'
            WHEN price = 0 THEN 'bad_price'
            WHEN year IS NULL OR year <= 1980 OR year > 2025 THEN 'bad_year'
            WHEN engine_capacity = 0 THEN 'bad_engine'
            WHEN power = 0 THEN 'bad_power'
            WHEN currency IS NULL OR currency <> 'PLN' THEN 'other_currency'
            WHEN row_id NOT IN (SELECT row_id FROM kept_offers) THEN 'price_outlier'
            WHEN row_id NOT IN (SELECT row_id FROM training_offers) THEN 'no_segment'
            ELSE 'rated' END AS outcome,
       count(*) AS offer_count
FROM parsed_offers
GROUP BY 1, 2
