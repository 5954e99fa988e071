SELECT * EXCLUDE (corrected_sales, corrected_price, raw)
         REPLACE (corrected_sales AS sls_sales, corrected_price AS sls_price)
FROM {{cleansed_sales}}
