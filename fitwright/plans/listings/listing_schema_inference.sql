WITH lines AS (
    SELECT *, regexp_replace(raw_line, '\r$', '') || ',' AS line
    FROM listing_lines WHERE line_no > 1
), unquoted AS (
    SELECT *, [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",\r\n]*),', 1)] AS texts
    FROM lines WHERE regexp_full_match(line, '(("([^"]|"")*"|[^",\r\n]*),){20}')
), records AS (
    SELECT line_id, file_name, line_no,
        [if(t IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, t) FOR t IN texts] AS f
    FROM unquoted
), fields AS (
    SELECT file_name, generate_subscripts(f, 1)::INT AS field_no, unnest(f) AS t,
        unnest(['sample_id', 'brand', 'model', 'transmission', 'color', 'odometer_value',
            'year_produced', 'engine_fuel', 'engine_has_gas', 'engine_type', 'engine_capacity',
            'body_type', 'has_warranty', 'state', 'drivetrain', 'is_exchangeable',
            'number_of_photos', 'views', 'duration_listed_days', 'price_eur']) AS field_name
    FROM records
)
SELECT file_name, field_no, field_name,
    CASE WHEN count(t) = 0 THEN 'double'
        WHEN bool_and(regexp_full_match(t, '-?[0-9]{1,18}'))
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(t, '-?[0-9]{1,18}(\.[0-9]+)?'))
            THEN 'double'
        WHEN bool_and(regexp_full_match(t, '[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]'))
            THEN 'boolean'
        ELSE 'string' END AS inferred_type,
    count(*) AS n_records, count(*) - count(t) AS n_missing
FROM fields GROUP BY file_name, field_no, field_name
