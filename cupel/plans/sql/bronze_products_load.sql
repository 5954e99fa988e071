SELECT delivery_no, try_cast(bare[1] AS BIGINT) AS prd_id, texts[2] AS prd_key, texts[3] AS prd_nm,
       texts[4] AS prd_cost, texts[5] AS prd_line, try_cast(bare[6] AS DATE) AS prd_start_dt,
       try_cast(bare[7] AS DATE) AS prd_end_dt
FROM {{judged_lines}} WHERE reason IS NULL AND table_name = 'crm_prd_info'
