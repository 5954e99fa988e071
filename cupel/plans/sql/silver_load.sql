-- Each silver row is turned into a list of its values, in which the nulls are counted.
WITH silver AS (
    SELECT 1 AS step, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM {{silver_customers_load}}
    UNION ALL SELECT 2, [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{silver_products_load}}
    UNION ALL SELECT 3, [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{silver_sales_load}}
    UNION ALL SELECT 4, [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{silver_demographics_load}}
    UNION ALL SELECT 5, [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{silver_locations_load}}
    UNION ALL SELECT 6, [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{silver_categories_load}}
), bronze AS (
    SELECT table_name, max(row_count) AS rows_read FROM {{profile_columns}} GROUP BY ALL
)
SELECT step, table_name, 'loaded' AS status, rows_read, count(cells) AS row_count,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM {{known_files}} JOIN bronze USING (table_name) LEFT JOIN silver USING (step)
GROUP BY ALL
