SELECT * EXCLUDE (corrected_sales, corrected_price, raw) FROM {{cleansed_sales}}
