-- The checks on one layer's customers, products, sales, demographics, locations and categories.
WITH failures(rule, column_name, rows_checked, rows_failed) AS (
    SELECT 'null_key', 'cst_id', count(*), count(*) - count(cst_id) FROM customers
    UNION ALL SELECT 'repeated_key', 'cst_id', count(*), count(*) FILTER (copies > 1)
        FROM (SELECT count(cst_id) OVER (PARTITION BY cst_id) AS copies FROM customers)
    UNION ALL SELECT 'untrimmed',
        unnest(['cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr']), count(*),
        unnest([count(*) FILTER (regexp_matches(cst_firstname, '^ +[^ ]')),
                count(*) FILTER (regexp_matches(cst_lastname, '^ +[^ ]')),
                count(*) FILTER (regexp_matches(cst_marital_status, '^ +[^ ]')),
                count(*) FILTER (regexp_matches(cst_gndr, '^ +[^ ]'))]) FROM customers
    UNION ALL SELECT 'untrimmed', unnest(['cat', 'subcat']), count(*),
        unnest([count(*) FILTER (regexp_matches(cat, '^ +[^ ]')),
                count(*) FILTER (regexp_matches(subcat, '^ +[^ ]'))]) FROM categories
    UNION ALL SELECT 'date_range', 'bdate', count(*),
        count(*) FILTER (bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2026-01-01')
            FROM demographics
    UNION ALL SELECT 'key_length', 'cid', count(*),
        count(*) FILTER (length(rtrim(cid, ' ')) <> expected) FROM locations
    UNION ALL SELECT 'date_order', 'prd_end_dt', count(*),
        count(*) FILTER (prd_end_dt < prd_start_dt) FROM products
    UNION ALL SELECT 'date_order', 'sls_order_dt', count(*),
        count(*) FILTER (ordered > shipped OR ordered > due) FROM sales
    UNION ALL SELECT 'amount', 'sls_sales', count(*), count(*) FILTER (a <> q * p) FROM sales
)
SELECT *, rows_failed = 0 AS passed FROM failures
