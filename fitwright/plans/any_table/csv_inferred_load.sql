WITH prices AS (
    SELECT * REPLACE (
        strftime(published_at, '%Y-%m-%d %H:%M:%S.%f') AS published_at,
        if(isfinite(open_price), open_price, NULL) AS open_price,
        if(isfinite(high_price), high_price, NULL) AS high_price,
        if(isfinite(low_price), low_price, NULL) AS low_price,
        if(isfinite(close_price), close_price, NULL) AS close_price,
        if(isfinite(adj_close), adj_close, NULL) AS adj_close)
    FROM fund_prices
), people AS (
    SELECT * REPLACE (if(isfinite(age), age, NULL) AS age, if(isfinite(fare), fare, NULL) AS fare)
    FROM passengers
), customers AS (
    SELECT * REPLACE (if(isfinite(monthly_charges), monthly_charges, NULL) AS monthly_charges)
    FROM subscribers
), fields AS (
    SELECT 'fund_prices' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM prices)
        UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'passengers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM people)
        UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'market_days', * FROM (SELECT COLUMNS(*)::VARCHAR FROM market_days)
        UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'subscribers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
        UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'stories', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stories)
        UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))
), texts AS (
    SELECT table_name, column_name,
        if(field IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, field) AS text,
        if(regexp_full_match(text, '[+-]?[0-9]+'), try_cast(text AS BIGINT), NULL) AS whole,
        if(whole IS NOT NULL OR regexp_full_match(
            text, '[+-]?(([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[0-9]+[eE][+-]?[0-9]+)'
        ), try_cast(text AS DOUBLE), NULL) AS number,
        CASE lower(text) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS flag
    FROM fields
)
SELECT table_name, column_name,
    CASE count(text) WHEN 0 THEN 'double' WHEN count(whole) THEN 'bigint'
        WHEN count(number) THEN 'double' WHEN count(flag) THEN 'boolean' ELSE 'string'
    END AS inferred_type,
    count(text) AS n_values, count(*) - count(text) AS n_missing,
    CASE inferred_type WHEN 'bigint' THEN count(DISTINCT whole)
        WHEN 'double' THEN count(DISTINCT number) WHEN 'boolean' THEN count(DISTINCT flag)
        ELSE count(DISTINCT text)
    END AS n_distinct,
    coalesce(CASE inferred_type WHEN 'string' THEN sum(length(text)) WHEN 'boolean' THEN sum(flag)
        ELSE sum(number) END, 0)::DOUBLE AS control_total
FROM texts
GROUP BY table_name, column_name
