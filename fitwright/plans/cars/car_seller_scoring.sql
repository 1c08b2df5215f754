WITH tensors AS (
    SELECT tensor_name, shape, weights::DOUBLE[] AS w
    FROM model_weights WHERE model_name = 'car_classifier'
), matrix_rows AS (
    SELECT tensor_name, code, w[code * shape[2] + 1 : (code + 1) * shape[2]] AS w
    FROM (SELECT *, unnest(range(shape[1])) AS code FROM tensors WHERE len(shape) = 2)
), inputs AS (
    SELECT car_id, [
        (model_year - (SELECT w[1] FROM tensors WHERE tensor_name = 'input.mean'))
            / (SELECT w[1] FROM tensors WHERE tensor_name = 'input.std'),
        (km_driven - (SELECT w[2] FROM tensors WHERE tensor_name = 'input.mean'))
            / (SELECT w[2] FROM tensors WHERE tensor_name = 'input.std'),
        (owner_count - (SELECT w[3] FROM tensors WHERE tensor_name = 'input.mean'))
            / (SELECT w[3] FROM tensors WHERE tensor_name = 'input.std'),
        (selling_price - (SELECT w[4] FROM tensors WHERE tensor_name = 'input.mean'))
            / (SELECT w[4] FROM tensors WHERE tensor_name = 'input.std')]
        || (SELECT w FROM matrix_rows WHERE tensor_name = 'embed.brand'
            AND code = brand_code)
        || (SELECT w FROM matrix_rows WHERE tensor_name = 'embed.fuel'
            AND code = fuel_code)
        || (SELECT w FROM matrix_rows WHERE tensor_name = 'embed.transmission'
            AND code = transmission_code) AS x
    FROM used_cars
    WHERE isfinite(model_year)
        AND isfinite(km_driven)
        AND isfinite(owner_count)
        AND isfinite(selling_price)
        AND brand_code BETWEEN 0 AND 31
        AND fuel_code BETWEEN 0 AND 3
        AND transmission_code BETWEEN 0 AND 1
), layer1 AS (
    SELECT car_id, list(list_dot_product(x, m.w) + b.w[code + 1] ORDER BY code) AS x
    FROM inputs, matrix_rows m, tensors b
    WHERE m.tensor_name = 'linear1.weight' AND b.tensor_name = 'linear1.bias'
    GROUP BY car_id
), logs1 AS (
    SELECT car_id, [v - ln(list_sum([exp(u) FOR u IN shifted])) FOR v IN shifted] AS x
    FROM (SELECT car_id, [v - list_max(x) FOR v IN x] AS shifted FROM layer1)
), layer2 AS (
    SELECT car_id, list(list_dot_product(x, m.w) + b.w[code + 1] ORDER BY code) AS x
    FROM logs1, matrix_rows m, tensors b
    WHERE m.tensor_name = 'linear2.weight' AND b.tensor_name = 'linear2.bias'
    GROUP BY car_id
), logs2 AS (
    SELECT car_id, [v - ln(list_sum([exp(u) FOR u IN shifted])) FOR v IN shifted] AS x
    FROM (SELECT car_id, [v - list_max(x) FOR v IN x] AS shifted FROM layer2)
), layer3 AS (
    SELECT car_id, list(list_dot_product(x, m.w) + b.w[code + 1] ORDER BY code) AS x
    FROM logs2, matrix_rows m, tensors b
    WHERE m.tensor_name = 'linear3.weight' AND b.tensor_name = 'linear3.bias'
    GROUP BY car_id
), logs3 AS (
    SELECT car_id, [v - ln(list_sum([exp(u) FOR u IN shifted])) FOR v IN shifted] AS x
    FROM (SELECT car_id, [v - list_max(x) FOR v IN x] AS shifted FROM layer3)
), scored AS (
    SELECT car_id, list_position(x, list_max(x)) - 1 AS predicted_code,
        exp(list_max(x)) AS probability
    FROM used_cars LEFT JOIN logs3 USING (car_id)
)
SELECT car_id, predicted_code, code_name AS predicted_name, probability
FROM scored LEFT JOIN code_names ON list_name = 'seller' AND code = predicted_code
