SELECT car_id, [brand_code, fuel_code, transmission_code, seller_code] AS codes,
    (model_year - avg(model_year) OVER ())
        / coalesce(nullif(stddev_pop(model_year) OVER (), 0), 1) AS model_year_z,
    (km_driven - avg(km_driven) OVER ())
        / coalesce(nullif(stddev_pop(km_driven) OVER (), 0), 1) AS km_driven_z,
    (owner_count - avg(owner_count) OVER ())
        / coalesce(nullif(stddev_pop(owner_count) OVER (), 0), 1) AS owner_count_z,
    (selling_price - avg(selling_price) OVER ())
        / coalesce(nullif(stddev_pop(selling_price) OVER (), 0), 1) AS selling_price_z
FROM used_cars WHERE COLUMNS(*) IS NOT NULL AND isfinite(selling_price)
