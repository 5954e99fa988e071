WITH customers AS {{silver_customers_load}},
products AS {{silver_products_load}},
raw_keys(relationship, side, key) AS (
    SELECT 'sales_customer', 'left', sls_cust_id::VARCHAR FROM crm_sales_details
    UNION ALL SELECT 'sales_customer', 'right', cst_id::VARCHAR FROM customers
    UNION ALL SELECT 'sales_product', 'left', sls_prd_key FROM crm_sales_details
    UNION ALL SELECT 'sales_product', 'right', prd_key_order FROM products
    UNION ALL SELECT 'product_category', 'left', prd_cat_id FROM products
    UNION ALL SELECT 'product_category', 'right', id FROM {{silver_categories_load}}
    UNION ALL SELECT unnest(['customer_demographics', 'customer_location']), 'left', cst_key
        FROM customers
    UNION ALL SELECT 'customer_demographics', 'right', cid FROM {{silver_demographics_load}}
    UNION ALL SELECT 'customer_location', 'right', cid FROM {{silver_locations_load}}
    UNION ALL SELECT unnest(['sales_customer', 'sales_product', 'product_category',
                             'customer_demographics', 'customer_location']), 'neither', NULL
), keys AS (
    SELECT relationship, side, nullif(upper(rtrim(key, ' ')), '') AS folded,
           count(folded) FILTER (side = 'left') OVER same AS lefts,
           count(folded) FILTER (side = 'right') OVER same AS rights
    FROM raw_keys WINDOW same AS (PARTITION BY relationship, folded)
)
SELECT relationship, count(*) FILTER (side = 'left') AS left_rows,
       count(*) FILTER (side = 'left' AND folded IS NULL) AS missing_rows,
       count(folded) FILTER (side = 'left' AND rights = 0) AS orphan_rows,
       count(*) FILTER (side = 'left' AND rights > 1) AS ambiguous_rows,
       coalesce(sum(rights) FILTER (side = 'left'), 0)::BIGINT AS matched_pairs,
       count(DISTINCT folded) FILTER (lefts = 0) AS unused_keys
FROM keys GROUP BY ALL
