SELECT class_code, code_name AS class_name, count(*) AS n_images,
    sum(count(*)) OVER () / count(*) AS class_weight
FROM fruit_images LEFT JOIN code_names ON list_name = 'fruit' AND code = class_code
WHERE class_code IS NOT NULL GROUP BY class_code, code_name
