SELECT upper(rtrim(prd_key_order, ' ')) AS product_number, prd_id AS product_id,
       prd_nm AS product_name, prd_cat_id AS category_id,
       coalesce(trim(cat, ' '), 'n/a') AS category,
       coalesce(trim(subcat, ' '), 'n/a') AS subcategory,
       coalesce(c.maintenance, 'n/a') AS maintenance, prd_cost AS cost, prd_line AS product_line,
       prd_start_dt AS start_date
FROM {{silver_products_load}} p
LEFT JOIN {{silver_categories_corrected}} c
    ON upper(rtrim(c.id, ' ')) = upper(rtrim(prd_cat_id, ' '))
WHERE prd_end_dt IS NULL AND rtrim(prd_key_order, ' ') <> ''
QUALIFY row_number() OVER (
    PARTITION BY upper(rtrim(prd_key_order, ' '))
    ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST, prd_key DESC,
             prd_nm DESC NULLS LAST, prd_cost DESC, prd_line DESC,
             cat NULLS LAST, subcat NULLS LAST, c.maintenance
) = 1
