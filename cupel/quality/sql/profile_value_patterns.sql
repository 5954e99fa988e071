SELECT table_name, column_name,
       value.regexp_replace('\p{Lu}', 'A', 'g').regexp_replace('\p{Ll}', 'a', 'g')
            .regexp_replace('\p{Nd}', '9', 'g') AS pattern,
       count(*) AS row_count, min(value) AS example
FROM {{bronze_cells}}
WHERE is_row AND NOT is_number
  AND (column_name IN ('cst_key', 'prd_key', 'prd_cost', 'cid', 'id') OR column_name LIKE 'sls%')
GROUP BY ALL
