SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt, unnest(date_faults) AS fault
FROM {{sales_faults}}
