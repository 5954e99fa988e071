SELECT cluster_id, count(*) AS cluster_size,
       arg_min(customer_number, age) FILTER (trim(customer_number, ' ') NOT IN ('', 'n/a'))
           AS customer_number,
       arg_min(first_name, age) FILTER (first_name NOT IN ('', 'n/a')) AS first_name,
       arg_min(last_name, age) FILTER (last_name NOT IN ('', 'n/a')) AS last_name,
       coalesce(arg_min(nullif(marital_status, 'n/a'), age), 'n/a') AS marital_status,
       coalesce(arg_min(nullif(gender, 'n/a'), age), 'n/a') AS gender,
       arg_min(birth_date, age) AS birth_date,
       coalesce(arg_min(nullif(country, 'n/a'), age), 'n/a') AS country,
       max(create_date) AS create_date
FROM (
    SELECT *, row_number() OVER (ORDER BY create_date DESC NULLS LAST, customer_id DESC) AS age
    FROM {{gold_dim_customers}} JOIN {{customer_identity_clusters}} ON cst_id = customer_id
)
GROUP BY cluster_id
HAVING count(*) > 1
