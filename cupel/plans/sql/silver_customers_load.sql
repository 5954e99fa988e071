SELECT * EXCLUDE (raw) FROM {{cleansed_customers}}
