WITH records AS (
    SELECT 'fund_prices' AS table_name, to_json(t) AS record FROM fund_prices t
    UNION ALL
    SELECT 'passengers' AS table_name, to_json(t) AS record FROM passengers t
    UNION ALL
    SELECT 'market_days' AS table_name, to_json(t) AS record FROM market_days t
    UNION ALL
    SELECT 'subscribers' AS table_name, to_json(t) AS record FROM subscribers t
), kinds AS (
    SELECT table_name, column_name, ordinal_position::INT AS column_no,
        CASE WHEN data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN 'numeric'
            WHEN data_type = 'VARCHAR' THEN 'text' ELSE 'other' END AS kind
    FROM information_schema.columns
), cells AS (
    SELECT kinds.*, row_no, (record ->> column_name) AS content,
        content IS NULL OR (kind = 'numeric' AND NOT isfinite(try_cast(content AS DOUBLE)))
            AS is_gap
    FROM (SELECT *, row_number() OVER () AS row_no FROM records) JOIN kinds USING (table_name)
)
SELECT table_name, column_name, column_no, kind, count(*) AS n_rows,
    count(*) FILTER (is_gap) AS n_missing, count(*) FILTER (NOT row_has_gap) AS n_complete_rows
FROM (SELECT *, bool_or(is_gap) OVER (PARTITION BY row_no) AS row_has_gap FROM cells)
GROUP BY table_name, column_name, column_no, kind
