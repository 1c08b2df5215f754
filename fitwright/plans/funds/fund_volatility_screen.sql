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
), bars AS (
    SELECT * FROM dated
    WHERE fund_symbol IS NOT NULL AND price_date BETWEEN '2021-10-01' AND '2021-11-01'
), funds AS (
    SELECT fund_symbol, count(close_price) AS n_prices,
        CASE WHEN count(close_price) < 2 THEN NULL
            WHEN min(close_price) = max(close_price) THEN 0
            ELSE stddev_samp(close_price) END AS volatility
    FROM bars GROUP BY fund_symbol
), ranked AS (
    SELECT *,
        row_number() OVER (ORDER BY round(volatility, 6) DESC NULLS LAST, fund_symbol) AS fund_rank
    FROM funds
)
SELECT feed_id, fund_symbol, price_date,
    (open_price - min(open_price) OVER ())
        / coalesce(nullif(max(open_price) OVER () - min(open_price) OVER (), 0), 1) AS open_price,
    (high_price - min(high_price) OVER ())
        / coalesce(nullif(max(high_price) OVER () - min(high_price) OVER (), 0), 1) AS high_price,
    (low_price - min(low_price) OVER ())
        / coalesce(nullif(max(low_price) OVER () - min(low_price) OVER (), 0), 1) AS low_price,
    (close_price - min(close_price) OVER ())
        / coalesce(nullif(max(close_price) OVER () - min(close_price) OVER (), 0), 1)
            AS close_price,
    (adj_close - min(adj_close) OVER ())
        / coalesce(nullif(max(adj_close) OVER () - min(adj_close) OVER (), 0), 1) AS adj_close,
    volume
FROM bars
WHERE fund_symbol IN (SELECT fund_symbol FROM ranked WHERE fund_rank <= 10)
