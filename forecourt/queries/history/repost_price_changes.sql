SELECT url, car_url,
       lag(url) OVER car AS previous_url,
       lag(price) OVER car AS previous_price,
       price,
       price / lag(price) OVER car AS price_factor,
       ((epoch_us(first_seen) - epoch_us(lag(first_seen) OVER car)) // 86400000000)::INTEGER
           AS days_between
FROM parsed_offers JOIN repost_groups USING (url) SEMI JOIN cleanup_offers USING (row_id)
WHERE first_seen IS NOT NULL AND currency = 'PLN' AND price > 0
WINDOW car AS (PARTITION BY car_url ORDER BY first_seen, url)
QUALIFY previous_url IS NOT NULL
