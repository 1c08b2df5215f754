SELECT * REPLACE (
    CASE WHEN isfinite(age) THEN age END AS age,
    CASE WHEN isfinite(fare) THEN fare END AS fare,
    CASE WHEN full_name NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN full_name END AS full_name,
    CASE WHEN sex NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN sex END AS sex,
    CASE WHEN ticket NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN ticket END AS ticket,
    CASE WHEN cabin NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN cabin END AS cabin,
    CASE WHEN embarked NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN embarked END AS embarked)
FROM passengers
