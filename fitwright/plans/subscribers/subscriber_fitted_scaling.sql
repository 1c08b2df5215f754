WITH customers AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN isfinite(monthly_charges) THEN monthly_charges END AS monthly_charges,
        CASE WHEN regexp_full_match(total_charges, ' *-?[0-9]+(\.[0-9]+)? *')
            AND isfinite(try_cast(total_charges AS DOUBLE))
            THEN try_cast(total_charges AS DOUBLE) END AS total_charges)
    FROM subscribers
), marked AS (
    SELECT *, coalesce(churn IN ('No', 'Yes'), false) AS in_fit FROM customers
), filled AS (
    SELECT customer_id, in_fit,
        coalesce(tenure, avg(tenure) FILTER (in_fit) OVER ()) AS tenure,
        coalesce(monthly_charges, avg(monthly_charges) FILTER (in_fit) OVER ()) AS monthly_charges,
        coalesce(total_charges, avg(total_charges) FILTER (in_fit) OVER ()) AS total_charges
    FROM marked
)
SELECT customer_id, in_fit,
    (tenure - avg(tenure) FILTER (in_fit) OVER ())
        / coalesce(nullif(stddev_pop(tenure) FILTER (in_fit) OVER (), 0), 1)
        AS tenure_z,
    (monthly_charges - avg(monthly_charges) FILTER (in_fit) OVER ())
        / coalesce(nullif(stddev_pop(monthly_charges) FILTER (in_fit) OVER (), 0), 1)
        AS monthly_charges_z,
    (total_charges - avg(total_charges) FILTER (in_fit) OVER ())
        / coalesce(nullif(stddev_pop(total_charges) FILTER (in_fit) OVER (), 0), 1)
        AS total_charges_z
FROM filled
