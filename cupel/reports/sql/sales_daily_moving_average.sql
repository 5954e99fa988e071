WITH days AS (
    SELECT coalesce(p.category, 'n/a') AS category, order_date,
           coalesce(sum(amount), 0)::BIGINT AS amount
    FROM {{sales_lines}} LEFT JOIN {{gold_dim_products}} p USING (product_number)
    WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT *,
       sum(amount) OVER (series RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS avg_7d,
       sum(amount) OVER (series RANGE INTERVAL 27 DAYS PRECEDING) / 28 AS avg_28d,
       (sum(amount) OVER (PARTITION BY category, year(order_date) ORDER BY order_date))::BIGINT
           AS ytd_amount
FROM days WINDOW series AS (PARTITION BY category ORDER BY order_date)
