SELECT brand_model,
       count(*) AS offer_count,
       CASE WHEN min(age) < max(age) THEN covar_pop(price, age) / var_pop(age) END
           AS price_per_year,
       avg(price) - price_per_year * avg(age) AS price_when_new,
       CASE WHEN min(age) < max(age) AND min(price) < max(price) THEN corr(price, age) ** 2 END
           AS r2
FROM training_offers
GROUP BY brand_model
