WITH customers AS (
    SELECT DISTINCT cst_id, NULL::DATE AS first_extract_dt FROM crm_cust_info
    UNION ALL
    SELECT cst_id, min(extract_dt) FROM crm_cust_updates ANTI JOIN crm_cust_info USING (cst_id)
    GROUP BY ALL
)
SELECT cst_id AS customer_id,
       row_number() OVER (ORDER BY first_extract_dt NULLS FIRST, cst_id) AS customer_key,
       first_extract_dt
FROM customers WHERE cst_id IS NOT NULL
