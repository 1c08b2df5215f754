WITH stacked AS (
    SELECT
        unnest(['open_price', 'high_price', 'low_price', 'close_price', 'adj_close', 'volume'])
            AS column_name,
        unnest([open_price, high_price, low_price, close_price, adj_close, volume::DOUBLE]) AS raw
    FROM fund_prices
), cleaned AS (
    SELECT column_name, CASE WHEN isfinite(raw) THEN raw END AS x FROM stacked
)
SELECT column_name, count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean_value,
    median(x) AS median_value, stddev_pop(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM cleaned GROUP BY column_name
