-- The silver sales lines, each with its corrected measures and the bronze row it came from.
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       ordered AS sls_order_dt, shipped AS sls_ship_dt, due AS sls_due_dt,
       CASE WHEN a > 0 AND coalesce(a = q * abs(p), true) THEN a ELSE q * abs(p) END AS sls_sales,
       q AS sls_quantity,
       CASE WHEN p > 0 THEN p WHEN q <> 0 THEN a // q END AS sls_price,
       CASE WHEN p <> 0 AND q IS NOT NULL THEN q * abs(p) WHEN a > 0 THEN a END AS corrected_sales,
       CASE WHEN p <> 0 THEN abs(p) WHEN a > 0 AND q <> 0 THEN a // q END AS corrected_price,
       s AS raw
FROM {{parsed_sales}} s
