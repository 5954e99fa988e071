WITH records AS (
    SELECT *, NULL::DATE AS extract_dt FROM crm_cust_info UNION ALL SELECT * FROM crm_cust_updates
), newest AS (
    SELECT *, bool_or(extract_dt IS NULL) OVER (PARTITION BY cst_id) AS was_stored FROM records
    QUALIFY rank() OVER (
        PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
        extract_dt DESC NULLS LAST) = 1
)
SELECT * EXCLUDE (raw), raw.extract_dt,
       CASE WHEN NOT raw.was_stored THEN 'inserted' WHEN raw.extract_dt IS NULL THEN 'kept'
            ELSE 'updated' END AS outcome
FROM (WITH crm_cust_info AS (FROM newest) FROM {{cleansed_customers}})
