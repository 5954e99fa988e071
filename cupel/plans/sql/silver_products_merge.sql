WITH merged AS (
    SELECT * FROM crm_prd_info ANTI JOIN crm_prd_updates USING (prd_id)
    UNION ALL
    SELECT DISTINCT * EXCLUDE (extract_dt) FROM crm_prd_updates WHERE prd_id IS NOT NULL
    QUALIFY extract_dt = max(extract_dt) OVER (PARTITION BY prd_id)
)
FROM (WITH crm_prd_info AS (FROM merged) FROM {{silver_products_load}})
