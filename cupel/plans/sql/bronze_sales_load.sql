SELECT delivery_no, texts[1] AS sls_ord_num, texts[2] AS sls_prd_key,
       try_cast(bare[3] AS BIGINT) AS sls_cust_id, texts[4] AS sls_order_dt,
       texts[5] AS sls_ship_dt, texts[6] AS sls_due_dt, texts[7] AS sls_sales,
       texts[8] AS sls_quantity, texts[9] AS sls_price
FROM {{judged_lines}} WHERE reason IS NULL AND table_name = 'crm_sales_details'
