SELECT column_name, value, count(*) AS rows_estimate,
       (SELECT count(*) FROM crm_sales_details) AS total_rows
FROM {{bronze_cells}}
WHERE column_name IN ('sls_cust_id', 'sls_prd_key', 'sls_ord_num') AND value IS NOT NULL
GROUP BY column_name, value HAVING rows_estimate * 100 >= (SELECT count(*) FROM crm_sales_details)
