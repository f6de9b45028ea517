-- The valid offers that are no price outliers.
SELECT *
FROM parsed_offers
WHERE is_active AND is_sane
  AND price BETWEEN (SELECT lower_bound FROM iqr_bounds) AND (SELECT upper_bound FROM iqr_bounds)
