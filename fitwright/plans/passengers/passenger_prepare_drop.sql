WITH typed AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(survived) THEN survived::DOUBLE END AS survived,
        CASE WHEN isfinite(pclass) THEN pclass::DOUBLE END AS pclass,
        CASE WHEN isfinite(age) THEN age::DOUBLE END AS age,
        CASE WHEN isfinite(sib_sp) THEN sib_sp::DOUBLE END AS sib_sp,
        CASE WHEN isfinite(parch) THEN parch::DOUBLE END AS parch,
        CASE WHEN isfinite(fare) THEN fare::DOUBLE END AS fare)
    FROM passengers
), whole AS (
    SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
), cleaned AS (
    SELECT * REPLACE (CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS sex) FROM whole
), levels AS (
    SELECT DISTINCT unnest([1, 2, 3, 4]) AS column_no,
        unnest([full_name, ticket, cabin, embarked]) AS level_text
    FROM cleaned
), after_first AS (
    SELECT * FROM levels WHERE level_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY column_no ORDER BY level_text) > 1
), slots AS (
    SELECT *, row_number() OVER (ORDER BY column_no, level_text) - 1 AS slot FROM after_first
)
SELECT passenger_id, survived, pclass, sex, age, sib_sp, parch, fare,
    (SELECT slot FROM slots WHERE column_no = 1 AND level_text = full_name) AS full_name_slot,
    (SELECT slot FROM slots WHERE column_no = 2 AND level_text = ticket) AS ticket_slot,
    (SELECT slot FROM slots WHERE column_no = 3 AND level_text = cabin) AS cabin_slot,
    (SELECT slot FROM slots WHERE column_no = 4 AND level_text = embarked) AS embarked_slot
FROM cleaned
