SELECT row_id,
       coalesce((mileage - avg(mileage) OVER ())
           / nullif(stddev_pop(mileage) OVER (), 0), 0) AS mileage_z,
       coalesce((engine_capacity - avg(engine_capacity) OVER ())
           / nullif(stddev_pop(engine_capacity) OVER (), 0), 0) AS engine_capacity_z,
       coalesce((power - avg(power) OVER ())
           / nullif(stddev_pop(power) OVER (), 0), 0) AS power_z,
       coalesce((age - avg(age) OVER ())
           / nullif(stddev_pop(age) OVER (), 0), 0) AS age_z,
       coalesce((mileage_per_year - avg(mileage_per_year) OVER ())
           / nullif(stddev_pop(mileage_per_year) OVER (), 0), 0) AS mileage_per_year_z
FROM training_offers
