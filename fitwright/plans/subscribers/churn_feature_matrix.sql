WITH customers AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN isfinite(monthly_charges) THEN monthly_charges END AS monthly_charges,
        CASE WHEN regexp_full_match(total_charges, ' *-?[0-9]+(\.[0-9]+)? *')
            AND isfinite(try_cast(total_charges AS DOUBLE))
            THEN try_cast(total_charges AS DOUBLE) END AS total_charges)
    FROM subscribers
), listed AS (
    SELECT *, [gender, partner, dependents, phone_service, multiple_lines, internet_service,
        online_security, online_backup, device_protection, tech_support, streaming_tv,
        streaming_movies, contract, paperless_billing, payment_method] AS texts
    FROM customers
), levels AS (
    SELECT DISTINCT generate_subscripts(texts, 1) AS column_no, unnest(texts) AS level_text
    FROM listed
), after_first AS (
    SELECT * FROM levels WHERE level_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY column_no ORDER BY level_text) > 1
), with_slots AS (
    SELECT *, (SELECT list(a ORDER BY column_no, level_text) FROM after_first a) AS slots
    FROM listed
)
SELECT customer_id, senior_citizen, tenure, monthly_charges, total_charges,
    coalesce([(texts[s.column_no] IS NOT DISTINCT FROM s.level_text)::INT FOR s IN slots], [])
        AS indicators,
    CASE churn WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 END AS churned
FROM with_slots
