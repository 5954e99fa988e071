WITH files AS (
    SELECT step, table_name, accepted, rejected,
           coalesce(min(step) FILTER (accepted IS NULL OR rejected > 10) OVER (), 7) AS first_stop,
           coalesce(min(step) FILTER (accepted IS NULL) OVER (), 7) AS second_stop
    FROM {{known_files}}
    LEFT JOIN (SELECT * FROM {{file_line_counts}} WHERE delivery_no = 2) USING (file_name)
), attempts AS (
    SELECT 1 AS attempt, 1 AS start, first_stop AS stop, * FROM files
    UNION ALL
    SELECT 2, first_stop, second_stop, * FROM files
)
SELECT attempt, step, table_name,
       CASE WHEN step < start THEN 'kept' WHEN step < stop THEN 'loaded'
            WHEN step = stop THEN 'failed' ELSE 'skipped' END AS status,
       CASE WHEN step < stop THEN accepted ELSE 0 END AS row_count,
       CASE WHEN step BETWEEN start AND stop THEN rejected END AS rejected_count
FROM attempts
