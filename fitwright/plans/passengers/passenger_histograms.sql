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
    SELECT * REPLACE (
        coalesce(survived, median(survived) OVER ()) AS survived,
        coalesce(pclass, median(pclass) OVER ()) AS pclass,
        coalesce(age, median(age) OVER ()) AS age,
        coalesce(sib_sp, median(sib_sp) OVER ()) AS sib_sp,
        coalesce(parch, median(parch) OVER ()) AS parch,
        coalesce(fare, median(fare) OVER ()) AS fare)
    FROM typed
), cleaned AS (
    SELECT * REPLACE (CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS sex) FROM whole
), stacked AS (
    SELECT unnest(['survived', 'pclass', 'sex', 'age', 'sib_sp', 'parch', 'fare']) AS column_name,
        unnest([survived, pclass, sex, age, sib_sp, parch, fare]) AS x
    FROM cleaned
), ranges AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM stacked WHERE x IS NOT NULL GROUP BY column_name
), counts AS (
    SELECT column_name, least(floor((30 * (x - lo)) / (hi - lo)), 29)::INT AS bin_no, count(*) AS n
    FROM stacked JOIN ranges USING (column_name)
    WHERE x IS NOT NULL GROUP BY column_name, bin_no
), bins AS (
    SELECT *, unnest(range(30))::INT AS bin_no FROM ranges
)
SELECT column_name, bin_no, lo + (hi - lo) * bin_no / 30 AS bin_low,
    lo + (hi - lo) * (bin_no + 1) / 30 AS bin_high, coalesce(n, 0) AS n_passengers
FROM bins LEFT JOIN counts USING (column_name, bin_no)
