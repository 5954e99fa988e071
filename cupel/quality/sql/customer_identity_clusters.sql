WITH RECURSIVE numbers AS (
    SELECT DISTINCT cst_id, nullif(upper(rtrim(cst_key, ' ')), '') AS number
    FROM crm_cust_info WHERE cst_id IS NOT NULL
), reached(cst_id, other) AS (
    SELECT cst_id, cst_id FROM numbers
    UNION
    SELECT r.cst_id, b.cst_id
    FROM reached r JOIN numbers a ON a.cst_id = r.other JOIN numbers b ON b.number = a.number
)
SELECT cst_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
