SELECT count(*) AS total_offers,
       format('{:,} - {:,} PLN',
              round_even(min(price), 0)::BIGINT, round_even(max(price), 0)::BIGINT) AS price_range,
       format('{} - {}',
              round_even(min(year), 0)::BIGINT, round_even(max(year), 0)::BIGINT) AS year_range,
       count(DISTINCT brand) AS brands,
       count(DISTINCT brand_model) AS segments,
       format('{:,} PLN', round_even(avg(price), 0)::BIGINT) AS avg_price_text,
       (SELECT 5 + coalesce(max(slot_count), 0) FROM encode_categories) AS features_used
FROM training_offers
