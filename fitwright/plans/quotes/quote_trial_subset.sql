SELECT sentence_id, row_number() OVER (ORDER BY sentence_id) AS row_no, tokens
FROM quote_sentences QUALIFY row_no <= 600
