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
), counts AS (
    SELECT run_id, epoch_no, stage, code, count(*) FILTER (true_class = code) AS support,
        count(*) FILTER (predicted_class = code) AS n_predicted,
        count(*) FILTER (true_class = code AND correct = 1) AS n_correct
    FROM (SELECT *, unnest(range(4)) AS code FROM samples) GROUP BY run_id, epoch_no, stage, code
), classes AS (
    SELECT *, if(n_correct = 0, 0, n_correct / n_predicted) AS p,
        if(n_correct = 0, 0, n_correct / support) AS r,
        if(n_correct = 0, 0, 2 * p * r / (p + r)) AS f1
    FROM counts WHERE support + n_predicted > 0
)
SELECT run_id, epoch_no, stage, code::VARCHAR AS entry, p AS precision_score, r AS recall_score,
    f1 AS f1_score, support
FROM classes
UNION ALL
SELECT run_id, epoch_no, stage, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY run_id, epoch_no, stage
UNION ALL
SELECT run_id, epoch_no, stage, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY run_id, epoch_no, stage
UNION ALL
SELECT run_id, epoch_no, stage, 'accuracy', sum(n_correct) / sum(support) AS share, share, share,
    sum(support)::BIGINT
FROM classes GROUP BY run_id, epoch_no, stage
