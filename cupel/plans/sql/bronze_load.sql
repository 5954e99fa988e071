WITH steps AS (
    SELECT delivery_no, unnest(range(1, 7))::INT AS step
    FROM (SELECT DISTINCT delivery_no FROM extract_lines)
), judged AS (
    SELECT *, CASE WHEN accepted IS NULL THEN 'missing_file'
                   WHEN rejected > 10 THEN 'too_many_rejects' END AS problem
    FROM steps JOIN {{known_files}} USING (step)
    LEFT JOIN {{file_line_counts}} USING (delivery_no, file_name)
), run AS (
    SELECT *, CASE WHEN count(problem) OVER earlier > 0 THEN 'skipped'
                   WHEN problem IS NULL THEN 'loaded' ELSE 'failed' END AS status
    FROM judged
    WINDOW earlier AS (
        PARTITION BY delivery_no ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT delivery_no, step, table_name, status,
       coalesce(last_value(CASE status WHEN 'loaded' THEN accepted WHEN 'failed' THEN 0 END
           IGNORE NULLS) OVER (PARTITION BY step ORDER BY delivery_no), 0) AS row_count,
       CASE WHEN status <> 'skipped' THEN rejected END AS rejected_count,
       CASE WHEN status = 'failed' THEN problem END AS error
FROM run
