SELECT *,
       (SELECT count(*) FROM valid_offers WHERE price < lower_bound) AS low_outliers,
       (SELECT count(*) FROM valid_offers WHERE price > upper_bound) AS high_outliers
FROM (
    SELECT count(*) AS valid_count,
           quantile_cont(price, 0.25) AS q1,
           quantile_cont(price, 0.75) AS q3,
           CASE WHEN q1 - (q3 - q1) < 0 THEN 0 ELSE q1 - (q3 - q1) END AS lower_bound,
           q3 + (q3 - q1) AS upper_bound
    FROM valid_offers
)
