WITH years AS (
    SELECT product_number, year(order_date)::INT AS order_year,
           coalesce(sum(amount), 0)::BIGINT AS amount
    FROM {{sales_lines}} WHERE product_number IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
SELECT y.*, p.amount AS previous_amount,
       CASE WHEN p.amount > 0 THEN (y.amount - p.amount) / p.amount END AS growth,
       avg(y.amount) OVER (PARTITION BY y.product_number) AS average_amount
FROM years y
LEFT JOIN years p ON p.product_number = y.product_number AND p.order_year = y.order_year - 1
