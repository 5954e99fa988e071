WITH demographics AS (
    SELECT upper(rtrim(cid, ' ')) AS number, min(bdate) AS birth_date,
           list(DISTINCT gen) FILTER (gen <> 'n/a') AS genders
    FROM {{silver_demographics_load}} WHERE rtrim(cid, ' ') <> '' GROUP BY ALL
), locations AS (
    SELECT upper(rtrim(cid, ' ')) AS number, min(cntry) AS country
    FROM {{silver_locations_corrected}} WHERE rtrim(cid, ' ') <> '' AND cntry <> 'n/a' GROUP BY ALL
)
SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name,
       cst_lastname AS last_name, cst_marital_status AS marital_status,
       CASE WHEN cst_gndr = 'n/a' AND len(genders) = 1 THEN genders[1] ELSE cst_gndr END AS gender,
       birth_date, coalesce(l.country, 'n/a') AS country, cst_create_date AS create_date
FROM {{silver_customers_load}}
LEFT JOIN demographics d ON d.number = upper(rtrim(cst_key, ' '))
LEFT JOIN locations l ON l.number = upper(rtrim(cst_key, ' '))
