(
    WITH customers AS (
        SELECT *,
               concat_ws('|', UNPACK(coalesce(COLUMNS(*)::VARCHAR, 'NULL'))) AS row_text
        FROM crm_cust_info),
    products AS (
        SELECT *,
               concat_ws('|', UNPACK(coalesce(COLUMNS(*)::VARCHAR, 'NULL'))) AS row_text
        FROM crm_prd_info),
    sales AS (
        SELECT *,
               concat_ws('|', UNPACK(coalesce(COLUMNS('^sls_')::VARCHAR, 'NULL'))) AS row_text
        FROM {{parsed_sales}}),
    demographics AS (
        SELECT *,
               concat_ws('|', UNPACK(coalesce(COLUMNS(*)::VARCHAR, 'NULL'))) AS row_text
        FROM erp_cust_az12),
    locations AS (
        SELECT *, 11 AS expected,
               concat_ws('|', UNPACK(coalesce(COLUMNS(*)::VARCHAR, 'NULL'))) AS row_text
        FROM erp_loc_a101),
    categories AS (
        SELECT *,
               concat_ws('|', UNPACK(coalesce(COLUMNS(*)::VARCHAR, 'NULL'))) AS row_text
        FROM erp_px_cat_g1v2)
    SELECT 'bronze' AS layer, * FROM {{layer_failed_rows}}
) UNION ALL (
    WITH customers AS (
        SELECT *,
               concat_ws('|', UNPACK(coalesce(COLUMNS(*)::VARCHAR, 'NULL'))) AS row_text
        FROM {{silver_customers_load}}),
    products AS (
        SELECT *,
               concat_ws('|', UNPACK(coalesce(COLUMNS(*)::VARCHAR, 'NULL'))) AS row_text
        FROM {{silver_products_load}}),
    sales(number, product, customer, ordered, shipped, due, a, q, p, row_text) AS (
        SELECT *,
               concat_ws('|', UNPACK(coalesce(COLUMNS('^sls_')::VARCHAR, 'NULL'))) AS row_text
        FROM {{silver_sales_load}}),
    demographics AS (
        SELECT *,
               concat_ws('|', UNPACK(coalesce(COLUMNS(*)::VARCHAR, 'NULL'))) AS row_text
        FROM {{silver_demographics_load}}),
    locations AS (
        SELECT *, 10 AS expected,
               concat_ws('|', UNPACK(coalesce(COLUMNS(*)::VARCHAR, 'NULL'))) AS row_text
        FROM {{silver_locations_load}}),
    categories AS (
        SELECT *,
               concat_ws('|', UNPACK(coalesce(COLUMNS(*)::VARCHAR, 'NULL'))) AS row_text
        FROM {{silver_categories_load}})
    SELECT 'silver' AS layer, * FROM {{layer_failed_rows}}
)
