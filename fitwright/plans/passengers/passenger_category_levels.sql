WITH stacked AS (
    SELECT unnest(['full_name', 'sex', 'ticket', 'cabin', 'embarked']) AS column_name,
        unnest([full_name, sex, ticket, cabin, embarked]) AS level_text
    FROM passengers
)
SELECT column_name, level_text,
    row_number() OVER (PARTITION BY column_name ORDER BY level_text) - 1 AS level_code,
    count(*) AS n_passengers
FROM stacked WHERE level_text IS NOT NULL GROUP BY column_name, level_text
