-- The silver sales after all extracts, in the terms of the fact table.
SELECT sls_ord_num AS order_number, upper(rtrim(sls_prd_key, ' ')) AS product_number,
       sls_cust_id AS customer_id, sls_order_dt AS order_date, sls_ship_dt AS ship_date,
       sls_due_dt AS due_date, sls_sales AS amount, sls_quantity AS quantity, sls_price AS price,
       extract_dt
FROM {{silver_sales_merge}}
