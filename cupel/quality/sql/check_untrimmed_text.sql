WITH cells AS (
    SELECT 'crm_cust_info' AS table_name, column_name, cst_id::VARCHAR AS row_id, value
    FROM crm_cust_info
    UNPIVOT (value FOR column_name IN (cst_firstname, cst_lastname, cst_marital_status, cst_gndr))
    UNION ALL
    SELECT 'erp_px_cat_g1v2', column_name, id, value
    FROM erp_px_cat_g1v2 UNPIVOT (value FOR column_name IN (cat, subcat))
)
SELECT *, regexp_matches(value, '^ +[^ ]') AS has_leading
FROM cells WHERE starts_with(value, ' ') OR ends_with(value, ' ')
