SELECT day_id,
    (dense_rank() OVER (ORDER BY outlook) - 1)::INT AS outlook,
    (dense_rank() OVER (ORDER BY temperature) - 1)::INT AS temperature,
    (dense_rank() OVER (ORDER BY humidity) - 1)::INT AS humidity,
    (dense_rank() OVER (ORDER BY wind) - 1)::INT AS wind,
    (dense_rank() OVER (ORDER BY decision) - 1)::INT AS decision
FROM market_days WHERE COLUMNS(*) IS NOT NULL
