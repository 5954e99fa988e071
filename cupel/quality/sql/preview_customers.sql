SELECT * REPLACE (
    coalesce(MAP {'M': 'Married', 'S': 'Single'}[upper(rtrim(cst_marital_status, ' '))], 'n/a')
        AS cst_marital_status,
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(rtrim(cst_gndr, ' '))], 'n/a') AS cst_gndr
)
FROM crm_cust_info
