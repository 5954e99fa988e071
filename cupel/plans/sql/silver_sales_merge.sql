WITH merged AS (
    SELECT *, NULL::DATE AS extract_dt
    FROM crm_sales_details ANTI JOIN crm_sales_updates USING (sls_ord_num)
    UNION ALL
    SELECT * FROM crm_sales_updates WHERE sls_ord_num IS NOT NULL
    QUALIFY extract_dt = max(extract_dt) OVER (PARTITION BY sls_ord_num)
)
SELECT * EXCLUDE (corrected_sales, corrected_price, raw), raw.extract_dt
FROM (WITH crm_sales_details AS (FROM merged) FROM {{cleansed_sales}})
