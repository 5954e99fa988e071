-- Every value of the six raw tables as text, with its table and column.
SELECT *, column_name IN ('cst_id', 'prd_id', 'sls_cust_id') AS is_number,
       column_name IN ('cst_create_date', 'prd_start_dt', 'prd_end_dt', 'bdate') AS is_date
FROM (
    SELECT table_name, unnest(names) AS column_name, unnest(cells) AS value,
           cells IS NOT NULL AS is_row
    FROM {{known_files}} LEFT JOIN (
        SELECT 1 AS step, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM crm_cust_info
        UNION ALL SELECT 2, [UNPACK(COLUMNS(*)::VARCHAR)] FROM crm_prd_info
        UNION ALL SELECT 3, [UNPACK(COLUMNS(*)::VARCHAR)] FROM crm_sales_details
        UNION ALL SELECT 4, [UNPACK(COLUMNS(*)::VARCHAR)] FROM erp_cust_az12
        UNION ALL SELECT 5, [UNPACK(COLUMNS(*)::VARCHAR)] FROM erp_loc_a101
        UNION ALL SELECT 6, [UNPACK(COLUMNS(*)::VARCHAR)] FROM erp_px_cat_g1v2
    ) USING (step)
)
