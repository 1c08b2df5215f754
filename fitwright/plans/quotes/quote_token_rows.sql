WITH usable AS (
    SELECT * FROM quote_sentences WHERE len(tokens) >= 2 AND list_count(tokens) = len(tokens)
)
SELECT sentence_id, unnest(range(len(tokens) - 1))::INT AS pos, unnest(tokens[:-2]) AS input_code,
    unnest(tokens[2:]) AS target_code
FROM usable
