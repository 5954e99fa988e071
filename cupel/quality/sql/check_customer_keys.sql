SELECT * FROM (SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY ALL)
WHERE cst_id IS NULL OR row_count >= 2
