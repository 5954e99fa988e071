SELECT cst_id, cst_key, cst_gndr AS crm_gender, count(*) FILTER (gen = 'Female') AS erp_female_rows,
       count(*) FILTER (gen = 'Male') AS erp_male_rows
FROM {{silver_customers_load}}
JOIN {{silver_demographics_load}} ON upper(rtrim(cst_key, ' ')) = upper(rtrim(cid, ' '))
WHERE rtrim(cst_key, ' ') <> ''
GROUP BY cst_id, cst_key, cst_gndr
HAVING bool_or('Female' IN (gen, cst_gndr)) AND bool_or('Male' IN (gen, cst_gndr))
