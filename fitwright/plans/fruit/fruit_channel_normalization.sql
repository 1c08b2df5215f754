WITH whole AS (
    SELECT * FROM fruit_images WHERE len(pixels) = 2352 AND list_count(pixels) = 2352
), cells AS (
    SELECT image_id, unnest(range(2352)) AS i, unnest(pixels) AS x FROM whole
), channels AS (
    SELECT i % 3 AS channel, avg(x) AS mean, var_pop(x) AS variance FROM cells GROUP BY channel
)
SELECT image_id, list((x - mean) / sqrt(variance + 1e-5) ORDER BY i) AS normalized
FROM cells JOIN channels ON channel = i % 3 GROUP BY image_id
