WITH usable AS (
    SELECT * FROM quote_sentences WHERE len(tokens) >= 2 AND list_count(tokens) = len(tokens)
)
SELECT sentence_id, list_resize(tokens[:-2], max(len(tokens)) OVER (), 0) AS inputs,
    list_resize(tokens[2:], max(len(tokens)) OVER (), 0) AS targets,
    (len(tokens) - 1)::INT AS n_steps
FROM usable
