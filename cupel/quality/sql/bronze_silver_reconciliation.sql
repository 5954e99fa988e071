-- Each silver row as three lists of text: the raw values, the values as read, and the results.
WITH pairs(step, raws, reads, cleans) AS (
    SELECT 1, [raw.cst_id::TEXT, raw.cst_key, raw.cst_firstname, raw.cst_lastname,
               raw.cst_marital_status, raw.cst_gndr, raw.cst_create_date::TEXT], NULL,
           [cst_id::TEXT, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
            cst_create_date::TEXT]
    FROM {{cleansed_customers}}
    UNION ALL
    SELECT 2, [raw.prd_id::TEXT, raw.prd_key, raw.prd_nm, raw.prd_cost, raw.prd_line,
               raw.prd_start_dt::TEXT, raw.prd_end_dt::TEXT],
           [raw.prd_id::TEXT, raw.prd_key, raw.prd_nm, raw.cost::TEXT, raw.prd_line,
            raw.prd_start_dt::TEXT, raw.prd_end_dt::TEXT],
           [prd_id::TEXT, prd_key, prd_nm, prd_cost::TEXT, prd_line, prd_start_dt::TEXT,
            prd_end_dt::TEXT]
    FROM {{cleansed_products}}
    UNION ALL
    SELECT 3, [raw.sls_ord_num, raw.sls_prd_key, raw.sls_cust_id::TEXT, raw.sls_order_dt,
               raw.sls_ship_dt, raw.sls_due_dt, raw.sls_sales, raw.sls_quantity, raw.sls_price],
           [raw.sls_ord_num, raw.sls_prd_key, raw.sls_cust_id::TEXT, raw.ordered::TEXT,
            raw.shipped::TEXT, raw.due::TEXT, raw.a::TEXT, raw.q::TEXT, raw.p::TEXT],
           [sls_ord_num, sls_prd_key, sls_cust_id::TEXT, sls_order_dt::TEXT, sls_ship_dt::TEXT,
            sls_due_dt::TEXT, sls_sales::TEXT, sls_quantity::TEXT, sls_price::TEXT]
    FROM {{cleansed_sales}}
    UNION ALL
    SELECT 4, [raw.cid, raw.bdate::TEXT, raw.gen], NULL, [cid, bdate::TEXT, gen]
    FROM {{cleansed_demographics}}
    UNION ALL
    SELECT 5, [raw.cid, raw.cntry], NULL, [cid, cntry] FROM {{cleansed_locations}}
    UNION ALL
    SELECT 6, [raw.id, raw.cat, raw.subcat, raw.maintenance], NULL, [id, cat, subcat, maintenance]
    FROM {{cleansed_categories}}
), cells AS (
    SELECT table_name, raws IS NOT NULL AS is_row, unnest(names) AS column_name,
           unnest(raws) AS raw,
           unnest(coalesce(reads, raws)) AS as_read, unnest(cleans) AS clean
    FROM {{known_files}} LEFT JOIN pairs USING (step)
), effects AS (
    SELECT table_name, column_name,
           CASE WHEN NOT is_row THEN NULL
                WHEN raw IS NULL THEN if(clean IS NULL, 'unchanged', 'filled')
                WHEN clean IS NULL THEN 'nulled'
                WHEN as_read = clean THEN 'unchanged' ELSE 'changed' END AS effect
    FROM cells
)
SELECT table_name, column_name, any_value(row_count) - count(effect) AS rows_dropped,
       count(*) FILTER (effect = 'unchanged') AS unchanged,
       count(*) FILTER (effect = 'changed') AS changed,
       count(*) FILTER (effect = 'nulled') AS nulled,
       count(*) FILTER (effect = 'filled') AS filled
FROM effects JOIN {{profile_columns}} USING (table_name, column_name)
GROUP BY table_name, column_name
