SELECT * EXCLUDE (raw) FROM {{cleansed_products}}
