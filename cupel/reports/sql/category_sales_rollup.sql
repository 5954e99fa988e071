WITH lines AS (
    SELECT coalesce(p.category, 'n/a') AS category, coalesce(p.subcategory, 'n/a') AS subcategory,
           coalesce(p.product_line, 'n/a') AS product_line, order_number, quantity, amount
    FROM {{sales_lines}} LEFT JOIN {{gold_dim_products}} p USING (product_number)
)
SELECT category, subcategory, product_line, count(*) AS line_count,
       count(DISTINCT order_number) AS orders, coalesce(sum(l.quantity), 0)::BIGINT AS quantity,
       coalesce(sum(l.amount), 0)::BIGINT AS amount,
       coalesce(sum(l.amount), 0) / (SELECT nullif(sum(amount), 0) FROM lines) AS total_share
FROM lines l GROUP BY ROLLUP (category, subcategory, product_line) HAVING count(*) > 0
