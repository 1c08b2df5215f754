WITH used AS (
    SELECT sentence_id, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS token
    FROM quote_sentences
), texts AS (
    SELECT sentence_id, string_agg(coalesce(code_name, '<unk>'), ' ' ORDER BY pos) AS words,
        count(*) - count(code_name) AS n_unknown
    FROM used LEFT JOIN code_names ON list_name = 'word' AND code = token
    GROUP BY sentence_id
)
SELECT sentence_id, CASE WHEN tokens IS NOT NULL THEN coalesce(words, '') END AS sentence_text,
    coalesce(n_unknown, 0)::INT AS n_unknown
FROM quote_sentences LEFT JOIN texts USING (sentence_id)
