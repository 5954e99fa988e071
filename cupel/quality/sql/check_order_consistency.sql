SELECT sls_ord_num, count(*) AS line_count, count(DISTINCT sls_cust_id) AS customers,
       count(DISTINCT ordered) AS order_dates, count(*) - count(DISTINCT s) AS repeated_lines
FROM {{parsed_sales}} s WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num HAVING customers > 1 OR order_dates > 1 OR repeated_lines > 0
