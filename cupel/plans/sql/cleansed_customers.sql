-- The silver customers, each with the bronze row it came from.
SELECT cst_id, cst_key, trim(c.cst_firstname, ' ') AS cst_firstname,
       trim(c.cst_lastname, ' ') AS cst_lastname,
       coalesce(MAP {'M': 'Married', 'S': 'Single'}[upper(trim(c.cst_marital_status, ' '))], 'n/a')
           AS cst_marital_status,
       coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(c.cst_gndr, ' '))], 'n/a') AS cst_gndr,
       cst_create_date, c AS raw
FROM {{preview_latest_customers}} c
