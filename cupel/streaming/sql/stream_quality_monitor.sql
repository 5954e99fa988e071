WITH crm_sales_details AS (FROM crm_sales_updates), lines AS (
    SELECT extract_dt, sls_ord_num IS NULL OR sls_prd_key IS NULL OR sls_cust_id IS NULL AS in_keys,
           len(date_faults) > 0 AS in_dates, amount_fault IS NOT NULL AS in_amounts
    FROM {{sales_faults}}
)
SELECT extract_dt, count(*) AS line_count, count(*) FILTER (in_keys) AS key_faults,
       count(*) FILTER (in_dates) AS date_faults, count(*) FILTER (in_amounts) AS amount_faults,
       count(*) FILTER (in_keys OR in_dates OR in_amounts) AS faulty_lines,
       faulty_lines * 10 > line_count AS alert
FROM lines GROUP BY extract_dt
