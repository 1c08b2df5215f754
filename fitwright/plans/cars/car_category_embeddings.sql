WITH tensors AS (
    SELECT tensor_name, shape, weights::DOUBLE[] AS w
    FROM model_weights WHERE model_name = 'car_regressor'
), matrix_rows AS (
    SELECT tensor_name, code, w[code * shape[2] + 1 : (code + 1) * shape[2]] AS w
    FROM (SELECT *, unnest(range(shape[1])) AS code FROM tensors WHERE len(shape) = 2)
), inputs AS (
    SELECT car_id, [
        (model_year - (SELECT w[1] FROM tensors WHERE tensor_name = 'input.mean'))
            / (SELECT w[1] FROM tensors WHERE tensor_name = 'input.std'),
        (km_driven - (SELECT w[2] FROM tensors WHERE tensor_name = 'input.mean'))
            / (SELECT w[2] FROM tensors WHERE tensor_name = 'input.std')]
        || (SELECT w FROM matrix_rows WHERE tensor_name = 'embed.brand'
            AND code = brand_code)
        || (SELECT w FROM matrix_rows WHERE tensor_name = 'embed.fuel'
            AND code = fuel_code)
        || (SELECT w FROM matrix_rows WHERE tensor_name = 'embed.transmission'
            AND code = transmission_code)
        || (SELECT w FROM matrix_rows WHERE tensor_name = 'embed.seller'
            AND code = seller_code) AS x
    FROM used_cars
    WHERE isfinite(model_year)
        AND isfinite(km_driven)
        AND brand_code BETWEEN 0 AND 31
        AND fuel_code BETWEEN 0 AND 3
        AND transmission_code BETWEEN 0 AND 1
        AND seller_code BETWEEN 0 AND 3
)
SELECT car_id, x AS features FROM inputs
