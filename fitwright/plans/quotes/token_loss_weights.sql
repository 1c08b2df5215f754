WITH counts AS (
    SELECT code AS word_code, code_name AS word, count(token) AS word_count
    FROM code_names LEFT JOIN (SELECT unnest(tokens) AS token FROM quote_sentences) ON token = code
    WHERE list_name = 'word' GROUP BY code, code_name
)
SELECT *, 1 - coalesce(word_count / nullif(sum(word_count) OVER (), 0), 0) AS loss_weight
FROM counts
