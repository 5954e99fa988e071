SELECT table_name, column_name, count(*) FILTER (is_row) AS row_count,
       count(*) FILTER (is_row AND value IS NULL) AS null_count,
       count(DISTINCT value) AS distinct_count,
       coalesce((min(try_cast(value AS BIGINT)) FILTER (is_number))::VARCHAR, min(value))
           AS min_value,
       coalesce((max(try_cast(value AS BIGINT)) FILTER (is_number))::VARCHAR, max(value))
           AS max_value,
       (max(length(value)) FILTER (NOT is_number AND NOT is_date))::INT AS max_length
FROM {{bronze_cells}} GROUP BY ALL
