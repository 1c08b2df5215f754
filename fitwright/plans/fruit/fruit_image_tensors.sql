WITH whole AS (
    SELECT * FROM fruit_images WHERE len(pixels) = 2352 AND list_count(pixels) = 2352
)
SELECT image_id, list_select(pixels, [i % 784 * 3 + i // 784 + 1 FOR i IN range(2352)])::FLOAT[]
        AS channel_first,
    CASE WHEN class_code BETWEEN 0 AND 66 THEN [(c = class_code)::INT FOR c IN range(67)] END
        AS one_hot
FROM whole
