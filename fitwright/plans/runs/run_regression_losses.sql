WITH samples AS (
    SELECT DISTINCT * FROM training_outputs
    WHERE len(outputs) = 2 AND len(targets) = 2
        AND len([x FOR x IN outputs || targets IF isfinite(x)]) = 4
), errors AS (
    SELECT *, abs(unnest(outputs) - unnest(targets)) AS e FROM samples
)
SELECT run_id, epoch_no, stage, count(*) // 2 AS n_samples, avg(e * e) AS mse,
    avg(if(e < 1, e * e / 2, e - 0.5)) AS huber
FROM errors GROUP BY run_id, epoch_no, stage
