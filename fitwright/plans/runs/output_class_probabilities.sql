WITH shifted AS (
    SELECT DISTINCT *, [x - list_max(outputs) FOR x IN outputs] AS scores
    FROM training_outputs
    WHERE len(outputs) = 4 AND len([x FOR x IN outputs IF isfinite(x)]) = 4
), scored AS (
    SELECT *, list_position(outputs, list_max(outputs)) - 1 AS predicted_class,
        [x - ln(list_sum([exp(y) FOR y IN scores])) FOR x IN scores] AS logs
    FROM shifted
)
SELECT output_id, predicted_class, [exp(x) FOR x IN logs] AS probabilities,
    logs AS log_probabilities
FROM scored
