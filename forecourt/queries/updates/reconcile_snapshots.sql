SELECT row_id, url, first_seen,
       coalesce(run_ts, last_seen) AS last_seen,
       coalesce(listed, is_active) AS is_active,
       search_url,
       title, price_raw, currency, brand, model, year_raw, mileage_raw, engine_capacity_raw,
       power_raw, fuel, gearbox, body, location, description, price_details
FROM reconciled_rows
LEFT JOIN (
    SELECT url, arg_max(run_ts, turn) AS run_ts, arg_max(listed, turn) AS listed
    FROM run_touches
    GROUP BY url
) USING (url)
