SELECT car_id, [brand_code, fuel_code, transmission_code, seller_code] AS codes,
    [model_year, km_driven]::DOUBLE[] AS numbers,
    [owner_count, selling_price]::DOUBLE[] AS targets
FROM used_cars WHERE COLUMNS(*) IS NOT NULL AND isfinite(selling_price)
