WITH figures AS (
    SELECT product_number, category, count(DISTINCT order_number) AS orders,
           count(DISTINCT customer_id) AS customers, coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(amount), 0)::BIGINT AS amount, max(order_date) AS last_order_date
    FROM {{gold_dim_products}} LEFT JOIN {{sales_lines}} USING (product_number) GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY category ORDER BY amount DESC) AS category_rank,
       amount / nullif(sum(amount) OVER (PARTITION BY category), 0) AS category_share
FROM figures
