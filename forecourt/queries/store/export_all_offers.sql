WITH fixed_names AS (
    SELECT ['url', 'first_seen', 'last_seen', 'is_active', 'search_url']
           || list(label ORDER BY label_no) AS names
    FROM source_labels
),
fixed_cells AS (
    SELECT unnest((SELECT names FROM fixed_names)) AS column_name,
           unnest(range(1, 21)) AS column_no,
           unnest([
               url, first_seen::VARCHAR, last_seen::VARCHAR, is_active::VARCHAR, search_url,
               title, price_raw, currency, brand, model, year_raw, mileage_raw, engine_capacity_raw,
               power_raw, fuel, gearbox, body, location, description, price_details
           ]) AS cell
    FROM offers
),
other_cells AS (
    SELECT pair.label AS column_name,
           20 + dense_rank() OVER (ORDER BY pair.label) AS column_no,
           pair.value AS cell
    FROM (
        SELECT row_id, unnest(attributes) AS pair, generate_subscripts(attributes, 1) AS pair_no
        FROM offers
    )
    WHERE pair.label <> '' AND NOT list_contains((SELECT names FROM fixed_names), pair.label)
    QUALIFY row_number() OVER (PARTITION BY row_id, pair.label ORDER BY pair_no DESC) = 1
)
SELECT column_name,
       column_no::INTEGER AS column_no,
       count(*) FILTER (cell <> '') AS filled_cells,
       (SELECT count(*) FROM offers) AS total_rows
FROM (SELECT * FROM fixed_cells UNION ALL SELECT * FROM other_cells)
GROUP BY column_name, column_no
