WITH sales AS {{cleansed_sales}},
compared(column_name, original_value, corrected_value) AS (
    SELECT 'sls_sales', sls_sales::VARCHAR, corrected_sales::VARCHAR FROM sales
    UNION ALL SELECT 'sls_price', sls_price::VARCHAR, corrected_price::VARCHAR FROM sales
    UNION ALL SELECT 'cntry', cntry, corrected FROM {{cleansed_locations}}
    UNION ALL SELECT 'maintenance', maintenance, corrected FROM {{cleansed_categories}}
)
SELECT *, count(*) AS row_count FROM compared
WHERE original_value IS DISTINCT FROM corrected_value GROUP BY ALL
