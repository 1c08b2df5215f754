WITH pieces AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS piece_no,
        regexp_extract_all(unnest(parts), '\p{L}+') AS words
    FROM (SELECT doc_id, regexp_split_to_array(text, '[.!?\n]') AS parts FROM documents)
), sentences AS (
    SELECT doc_id, words,
        (row_number() OVER (PARTITION BY doc_id ORDER BY piece_no) - 1)::INT AS sentence_no
    FROM pieces WHERE len(words) BETWEEN 3 AND 20
), used AS (
    -- DuckDB lower-cases letter by letter, so the dotted I and the final sigma are spelled out.
    SELECT doc_id, sentence_no, generate_subscripts(words, 1) AS pos,
        lower(replace(regexp_replace(unnest(words), '([\p{Lu}\p{Ll}])Σ$', '\1ς'),
            'İ', 'i' || chr(775))) AS word
    FROM sentences
), vocabulary AS (
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS word_code,
        count(*) AS word_count
    FROM used GROUP BY word
)
SELECT doc_id, sentence_no, list(word_code ORDER BY pos) AS tokens
FROM used JOIN vocabulary USING (word) GROUP BY doc_id, sentence_no
