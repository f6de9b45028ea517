SELECT scrape_id, url, run_ts AS first_seen, run_ts AS last_seen, true AS is_active, search_url,
       title, price_raw, currency, brand, model, year_raw, mileage_raw, engine_capacity_raw,
       power_raw, fuel, gearbox, body, location, description, price_details
FROM offers_from_records ANTI JOIN offers USING (url)
QUALIFY rank() OVER (PARTITION BY url ORDER BY run_ts, search_url) = 1
