WITH shifted AS (
    SELECT DISTINCT *, [x - list_max(outputs) FOR x IN outputs] AS scores
    FROM training_outputs
    WHERE len(outputs) = 4 AND len([x FOR x IN outputs IF isfinite(x)]) = 4
), scored AS (
    SELECT *, list_position(outputs, list_max(outputs)) - 1 AS predicted_class,
        [x - ln(list_sum([exp(y) FOR y IN scores])) FOR x IN scores] AS logs
    FROM shifted
), samples AS (
    SELECT *, -logs[true_class + 1] AS loss, (predicted_class = true_class)::INT AS correct
    FROM scored WHERE true_class BETWEEN 0 AND 3
), batches AS (
    SELECT run_id, epoch_no, stage, avg(loss) AS loss, avg(correct) AS accuracy
    FROM samples GROUP BY run_id, epoch_no, stage, batch_no
)
SELECT run_id, epoch_no,
    avg(loss) FILTER (stage = 'train') AS train_loss,
    avg(accuracy) FILTER (stage = 'train') AS train_accuracy,
    avg(loss) FILTER (stage = 'test') AS test_loss,
    avg(accuracy) FILTER (stage = 'test') AS test_accuracy
FROM batches GROUP BY run_id, epoch_no
