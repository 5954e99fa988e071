-- The first delivery's accepted lines stand in for the raw tables.
WITH loaded AS (
    SELECT count(*) AS steps FROM {{bronze_load}} WHERE delivery_no = 1 AND status = 'loaded'
), crm_cust_info AS (
    SELECT * EXCLUDE (delivery_no) FROM {{bronze_customers_load}}
    WHERE delivery_no = 1 AND (FROM loaded) >= 1
), crm_prd_info AS (
    SELECT * EXCLUDE (delivery_no) FROM {{bronze_products_load}}
    WHERE delivery_no = 1 AND (FROM loaded) >= 2
), crm_sales_details AS (
    SELECT * EXCLUDE (delivery_no) FROM {{bronze_sales_load}}
    WHERE delivery_no = 1 AND (FROM loaded) >= 3
), erp AS (
    SELECT * FROM {{bronze_erp_load}} JOIN {{known_files}} USING (table_name)
    WHERE delivery_no = 1 AND (FROM loaded) >= step
),
erp_cust_az12 AS (SELECT cid, bdate, gen FROM erp WHERE step = 4),
erp_loc_a101 AS (SELECT cid, cntry FROM erp WHERE step = 5),
erp_px_cat_g1v2 AS (SELECT id, cat, subcat, maintenance FROM erp WHERE step = 6),
gold AS (
    SELECT 'dim_customers' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
    FROM {{gold_dim_customers}}
    UNION ALL SELECT 'dim_products', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{gold_dim_products}}
    UNION ALL SELECT 'fact_sales', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{gold_fact_sales}}
    UNION ALL SELECT unnest(['dim_customers', 'dim_products', 'fact_sales']), NULL
), later AS (
    SELECT 'silver' AS layer, table_name, row_count, null_cells FROM {{silver_load}}
    UNION ALL
    SELECT 'gold', table_name, count(cells), coalesce(sum(len(cells) - list_count(cells)), 0)
    FROM gold GROUP BY ALL
)
SELECT 'bronze' AS layer, table_name, max(row_count) AS row_count,
       sum(null_count)::BIGINT AS null_cells, NULL::BIGINT AS amount
FROM {{profile_columns}} GROUP BY ALL
UNION ALL
SELECT layer, table_name, row_count * ran, (null_cells * ran)::BIGINT,
       CASE WHEN table_name IN ('crm_sales_details', 'fact_sales')
            THEN (SELECT coalesce(sum(amount), 0)::BIGINT FROM {{sales_lines}}) * ran END
FROM (SELECT *, ((FROM loaded) = 6)::INT AS ran FROM later)
