WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(price_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND price_date >= '0001' THEN try_cast(price_date AS DATE) END AS price_date,
        CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
        CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
        CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
        CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
        CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close)
    FROM fund_prices
), judged AS (
    SELECT *, coalesce(strftime(price_date, '%Y-%m'), 'none') AS price_month,
        CASE WHEN row_number() OVER (PARTITION BY feed_id) > 1 THEN 'repeat'
            WHEN price_date IS NULL THEN 'bad_date'
            WHEN fund_symbol IS NULL THEN 'no_symbol'
            ELSE 'loaded' END AS status
    FROM dated
)
SELECT price_month, status, count(*) AS n_rows, count(DISTINCT fund_symbol) AS n_funds,
    count(*) - count(close_price) AS n_missing_close
FROM judged GROUP BY price_month, status
