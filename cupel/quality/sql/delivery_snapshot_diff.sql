WITH steps AS (
    SELECT delivery_no, lag(delivery_no) OVER (ORDER BY delivery_no) AS earlier
    FROM (SELECT DISTINCT delivery_no FROM extract_lines WHERE file_name = 'cust_info.csv')
    QUALIFY earlier IS NOT NULL
), crm_cust_info AS (
    -- An id that includes the delivery keeps the snapshots apart while they are cleansed.
    SELECT * EXCLUDE (delivery_no) REPLACE ([delivery_no, cst_id] AS cst_id)
    FROM {{bronze_customers_load}} b WHERE b.cst_id IS NOT NULL
),
snapshots AS {{silver_customers_load}},
olds AS (SELECT *, cst_id[2] AS id FROM snapshots JOIN steps ON cst_id[1] = earlier),
news AS (SELECT *, cst_id[2] AS id FROM snapshots JOIN steps ON cst_id[1] = delivery_no),
compared AS (
    SELECT delivery_no, id,
           CASE WHEN o.cst_id IS NULL THEN 'added' WHEN n.cst_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           concat_ws(',',
               if(o.cst_key IS DISTINCT FROM n.cst_key, 'cst_key', NULL),
               if(o.cst_firstname IS DISTINCT FROM n.cst_firstname, 'cst_firstname', NULL),
               if(o.cst_lastname IS DISTINCT FROM n.cst_lastname, 'cst_lastname', NULL),
               if(o.cst_marital_status <> n.cst_marital_status, 'cst_marital_status', NULL),
               if(o.cst_gndr <> n.cst_gndr, 'cst_gndr', NULL),
               if(o.cst_create_date IS DISTINCT FROM n.cst_create_date, 'cst_create_date', NULL)
           ) AS differing
    FROM olds o FULL JOIN news n USING (delivery_no, id)
)
SELECT delivery_no, id AS cst_id, change, if(change = 'changed', differing, NULL) AS changed_columns
FROM compared WHERE change <> 'changed' OR differing <> ''
