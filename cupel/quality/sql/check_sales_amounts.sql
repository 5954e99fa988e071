SELECT sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price, amount_fault AS fault,
       q * abs(p) AS expected_sales
FROM {{sales_faults}} WHERE amount_fault IS NOT NULL
