-- The failing rows of one layer's six tables, each of which comes with its row_text.
SELECT 'null_key' AS rule, 'crm_cust_info' AS table_name, 'cst_id' AS column_name, row_text
    FROM customers WHERE cst_id IS NULL
UNION ALL SELECT 'repeated_key', 'crm_cust_info', 'cst_id', row_text
    FROM customers QUALIFY count(cst_id) OVER (PARTITION BY cst_id) > 1
UNION ALL SELECT 'untrimmed', 'crm_cust_info', name, row_text
    FROM (UNPIVOT customers ON cst_firstname, cst_lastname, cst_marital_status, cst_gndr)
    WHERE starts_with(value, ' ') AND trim(value, ' ') <> ''
UNION ALL SELECT 'untrimmed', 'erp_px_cat_g1v2', name, row_text
    FROM (UNPIVOT categories ON cat, subcat)
    WHERE starts_with(value, ' ') AND trim(value, ' ') <> ''
UNION ALL SELECT 'date_range', 'erp_cust_az12', 'bdate', row_text
    FROM demographics WHERE bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2026-01-01'
UNION ALL SELECT 'key_length', 'erp_loc_a101', 'cid', row_text
    FROM locations WHERE length(rtrim(cid, ' ')) <> expected
UNION ALL SELECT 'date_order', 'crm_prd_info', 'prd_end_dt', row_text
    FROM products WHERE prd_end_dt < prd_start_dt
UNION ALL SELECT 'date_order', 'crm_sales_details', 'sls_order_dt', row_text
    FROM sales WHERE ordered > shipped OR ordered > due
UNION ALL SELECT 'amount', 'crm_sales_details', 'sls_sales', row_text
    FROM sales WHERE a <> q * p
