SELECT prd_id, prd_key, prd_start_dt, prd_end_dt, next_start_dt,
       CASE WHEN prd_start_dt IS NULL THEN 'no_start'
            WHEN prd_end_dt < prd_start_dt THEN 'ends_before_start'
            WHEN next_start_dt IS NOT NULL AND (prd_end_dt IS NULL OR prd_end_dt >= next_start_dt)
                THEN 'overlap'
            WHEN prd_end_dt + 1 < next_start_dt THEN 'gap' END AS fault
FROM {{product_timeline}} WHERE fault IS NOT NULL
