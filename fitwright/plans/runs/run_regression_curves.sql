WITH samples AS (
    SELECT DISTINCT * FROM training_outputs
    WHERE len(outputs) = 2 AND len(targets) = 2
        AND len([x FOR x IN outputs || targets IF isfinite(x)]) = 4
), errors AS (
    SELECT *, abs(unnest(outputs) - unnest(targets)) AS e FROM samples
), batches AS (
    SELECT run_id, epoch_no, stage, avg(if(e < 1, e * e / 2, e - 0.5)) AS loss
    FROM errors GROUP BY run_id, epoch_no, stage, batch_no
)
SELECT run_id, epoch_no, avg(loss) FILTER (stage = 'train') AS train_loss,
    avg(loss) FILTER (stage = 'test') AS test_loss
FROM batches GROUP BY run_id, epoch_no
