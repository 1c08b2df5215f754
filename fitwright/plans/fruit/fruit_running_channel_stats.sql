WITH RECURSIVE whole AS (
    SELECT * FROM fruit_images WHERE len(pixels) = 2352 AND list_count(pixels) = 2352
), cells AS (
    SELECT batch_no, unnest(range(2352)) % 3 AS channel, unnest(pixels) AS x
    FROM (SELECT *, (row_number() OVER (ORDER BY image_id) - 1) // 128 AS batch_no FROM whole)
), batches AS MATERIALIZED (
    SELECT batch_no, channel::INT AS channel, (count(*) // 784)::INT AS n_images,
        avg(x) AS batch_mean, var_pop(x) AS batch_var
    FROM cells GROUP BY batch_no, channel HAVING n_images > 1
), running AS (
    SELECT *, 0.1 * batch_mean AS running_mean, 0.9 + 0.1 * batch_var AS running_var
    FROM batches WHERE batch_no = 0
    UNION ALL
    SELECT b.*, 0.9 * r.running_mean + 0.1 * b.batch_mean, 0.9 * r.running_var + 0.1 * b.batch_var
    FROM running r JOIN batches b ON b.channel = r.channel AND b.batch_no = r.batch_no + 1
)
SELECT * FROM running
