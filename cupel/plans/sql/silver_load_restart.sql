WITH unreadable AS (
    SELECT 2 AS step, count(*) AS bad_rows FROM crm_prd_info
    WHERE NOT regexp_full_match(prd_cost, ' *[+-]?[0-9]{1,9} *')
    UNION ALL
    SELECT 3, count(*) FROM {{check_sales_amounts}} WHERE fault = 'unreadable'
), steps AS (
    SELECT *, coalesce(min(step) FILTER (bad_rows > 0) OVER (), 7) AS stop
    FROM {{silver_load}} LEFT JOIN unreadable USING (step)
)
SELECT 1 AS attempt, step, table_name,
       CASE WHEN step < stop THEN 'loaded' WHEN step = stop THEN 'failed' ELSE 'skipped' END
           AS status,
       CASE WHEN step < stop THEN row_count ELSE 0 END AS row_count,
       CASE WHEN step = stop THEN bad_rows END AS bad_rows
FROM steps
UNION ALL
SELECT 2, step, table_name, CASE WHEN step < stop THEN 'kept' ELSE 'loaded' END, row_count, NULL
FROM steps
