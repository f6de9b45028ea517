SELECT row_id, url, price, year, mileage, engine_capacity, power, age, mileage_per_year, brand_model
FROM parsed_offers
