SELECT row_id,
       (brand_no - 1)::INTEGER AS brand_slot,
       (brands + fuel_no - 1)::INTEGER AS fuel_slot,
       (brands + fuels + gearbox_no - 1)::INTEGER AS gearbox_slot,
       (brands + fuels + gearboxes + body_no - 1)::INTEGER AS body_slot,
       (brands + fuels + gearboxes + bodies)::INTEGER AS slot_count
FROM (
    SELECT *, max(brand_no) OVER () AS brands, max(fuel_no) OVER () AS fuels,
           max(gearbox_no) OVER () AS gearboxes, max(body_no) OVER () AS bodies
    FROM (
        SELECT row_id,
               dense_rank() OVER (ORDER BY brand NULLS LAST) AS brand_no,
               dense_rank() OVER (ORDER BY fuel NULLS LAST) AS fuel_no,
               dense_rank() OVER (ORDER BY gearbox NULLS LAST) AS gearbox_no,
               dense_rank() OVER (ORDER BY body NULLS LAST) AS body_no
        FROM kept_offers
    )
)
