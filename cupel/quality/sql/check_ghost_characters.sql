WITH characters AS (
    SELECT table_name, column_name, cell, unicode(unnest(string_split(value, ''))) AS code_point
    FROM (SELECT *, row_number() OVER () AS cell FROM {{bronze_cells}}
          WHERE regexp_matches(value, '[^ -~]'))
)
SELECT table_name, column_name, code_point, count(DISTINCT cell) AS row_count,
       count(*) AS occurrences
FROM characters
WHERE code_point < 32 OR code_point BETWEEN 127 AND 160 OR code_point IN (8203, 8204, 8205, 65279)
GROUP BY ALL
