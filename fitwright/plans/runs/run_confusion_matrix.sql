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
), cells AS (
    SELECT run_id, epoch_no, stage, (cell // 4)::INT AS true_code, (cell % 4)::INT
        AS predicted_code,
        count(*) FILTER (true_class * 4 + predicted_class = cell) AS n_samples, count(*) AS total
    FROM (SELECT *, unnest(range(16)) AS cell FROM samples) GROUP BY run_id, epoch_no, stage, cell
)
SELECT run_id, epoch_no, stage, true_code AS true_class, predicted_code AS predicted_class,
    n_samples, round_even(100 * n_samples / total, 0)::INT AS percent_of_total
FROM cells
