WITH stacked AS (
    SELECT seller_code,
        unnest(['model_year', 'km_driven', 'owner_count', 'selling_price']) AS feature,
        unnest([model_year, km_driven, owner_count, selling_price]::DOUBLE[]) AS x
    FROM used_cars WHERE seller_code IS NOT NULL
), counts AS (
    SELECT feature, x, seller_code, count(*) AS n FROM stacked WHERE isfinite(x) GROUP BY ALL
), sides AS (
    SELECT feature, x, lead(x) OVER ascending AS next_x, sum(coalesce(n, 0)) OVER ascending AS l,
        sum(n) OVER (PARTITION BY feature, seller_code) AS t, t - l AS r
    FROM (SELECT DISTINCT feature, x FROM counts)
    JOIN (SELECT DISTINCT feature, seller_code FROM counts) USING (feature)
    LEFT JOIN counts USING (feature, x, seller_code)
    WINDOW ascending AS (PARTITION BY feature, seller_code ORDER BY x)
), candidates AS (
    SELECT feature, sum(t)::BIGINT AS n_cars, (x + next_x) / 2 AS threshold,
        (sum(t) * log2(sum(t)) - sum(t * log2(t))
            - sum(l) * log2(sum(l)) + sum(l * log2(greatest(l, 1)))
            - sum(r) * log2(sum(r)) + sum(r * log2(greatest(r, 1)))) / sum(t) AS gain,
        sum(l)::BIGINT AS n_left
    FROM sides WHERE next_x IS NOT NULL GROUP BY feature, x, next_x
), tied AS (
    SELECT * FROM candidates QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-12
)
SELECT * FROM tied QUALIFY threshold = min(threshold) OVER (PARTITION BY feature)
