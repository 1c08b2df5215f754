WITH usable AS (
    SELECT * FROM quote_sentences WHERE len(tokens) >= 2 AND list_count(tokens) = len(tokens)
), inputs AS (
    SELECT sentence_id, unnest(range(len(tokens) - 1))::INT AS pos, unnest(tokens[:-2])
        AS input_code
    FROM usable WHERE list_min(tokens) >= 0 AND list_max(tokens) < 2000
), cells AS (
    SELECT unnest(range(len(weights))) AS i, unnest(weights)::DOUBLE AS w
    FROM model_weights WHERE model_name = 'quote_transformer' AND tensor_name = 'embed.word'
), angles AS (
    SELECT *, pos * pow(10000, -(i % 64 - i % 2) / 64) AS angle
    FROM inputs JOIN cells ON input_code = i // 64
)
SELECT sentence_id, pos, input_code,
    list(w + if(i % 2 = 0, sin(angle), cos(angle)) ORDER BY i) AS embedding
FROM angles GROUP BY sentence_id, pos, input_code
