(
    WITH customers AS (FROM crm_cust_info),
    products AS (FROM crm_prd_info),
    sales AS {{parsed_sales}},
    demographics AS (FROM erp_cust_az12),
    locations AS (SELECT *, 11 AS expected FROM erp_loc_a101),
    categories AS (FROM erp_px_cat_g1v2)
    SELECT 'bronze' AS layer, * FROM {{layer_check_results}}
) UNION ALL (
    WITH customers AS {{silver_customers_load}},
    products AS {{silver_products_load}},
    sales(number, product, customer, ordered, shipped, due, a, q, p) AS {{silver_sales_load}},
    demographics AS {{silver_demographics_load}},
    locations AS (SELECT *, 10 AS expected FROM {{silver_locations_load}}),
    categories AS {{silver_categories_load}}
    SELECT 'silver' AS layer, * FROM {{layer_check_results}}
)
