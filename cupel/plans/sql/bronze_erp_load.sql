WITH accepted AS (SELECT * FROM {{judged_lines}} WHERE reason IS NULL)
SELECT delivery_no, table_name, texts[1] AS cid, try_cast(bare[2] AS DATE) AS bdate, texts[3] AS gen
FROM accepted WHERE table_name = 'erp_cust_az12'
UNION ALL BY NAME
SELECT delivery_no, table_name, texts[1] AS cid, texts[2] AS cntry
FROM accepted WHERE table_name = 'erp_loc_a101'
UNION ALL BY NAME
SELECT delivery_no, table_name, texts[1] AS id, texts[2] AS cat, texts[3] AS subcat,
       texts[4] AS maintenance
FROM accepted WHERE table_name = 'erp_px_cat_g1v2'
