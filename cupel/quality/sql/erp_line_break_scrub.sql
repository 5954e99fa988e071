SELECT table_name, row_id, regexp_replace(raw, '[\r\n]', '', 'g') AS value,
       coalesce(len(regexp_extract_all(raw, '[\r\n]')), 0)::INT AS removed
FROM (
    SELECT 'erp_cust_az12' AS table_name, cid AS row_id, gen AS raw FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', cid, cntry FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', id, maintenance FROM erp_px_cat_g1v2
)
