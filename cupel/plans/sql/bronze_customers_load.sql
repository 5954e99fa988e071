SELECT delivery_no, try_cast(bare[1] AS BIGINT) AS cst_id, texts[2] AS cst_key,
       texts[3] AS cst_firstname, texts[4] AS cst_lastname, texts[5] AS cst_marital_status,
       texts[6] AS cst_gndr, try_cast(bare[7] AS DATE) AS cst_create_date
FROM {{judged_lines}} WHERE reason IS NULL AND table_name = 'crm_cust_info'
