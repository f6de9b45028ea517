-- The stored rows with their features, and whether those are fit for pricing.
SELECT *,
       coalesce(try_cast(regexp_replace(
           replace(price_raw, ',', '.'), '[^0-9.]', '', 'g'
       ) AS DOUBLE), 0) AS price,
       try_cast(regexp_extract(
           year_raw, '^[[:space:]]*([0-9]+(\.[0-9]+)?)[[:space:]]*$', 1
       ) AS DOUBLE) AS year,
       coalesce(try_cast(regexp_replace(regexp_replace(
           replace(mileage_raw, 'cm3', ''), '\.0$', ''), '[^0-9]', '', 'g'
       ) AS DOUBLE), 0) AS mileage,
       coalesce(try_cast(regexp_replace(regexp_replace(
           replace(engine_capacity_raw, 'cm3', ''), '\.0$', ''), '[^0-9]', '', 'g'
       ) AS DOUBLE), 0) AS engine_capacity,
       coalesce(try_cast(regexp_replace(regexp_replace(
           replace(power_raw, 'cm3', ''), '\.0$', ''), '[^0-9]', '', 'g'
       ) AS DOUBLE), 0) AS power,
       2025 - year AS age,
       mileage / nullif(age + 1, 0) AS mileage_per_year,
       brand || '_' || model AS brand_model,
       currency = 'PLN' AND price > 0 AND engine_capacity > 0 AND power > 0
           AND year > 1980 AND year <= 2025 AS is_sane
FROM offers
