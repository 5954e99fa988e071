WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           count(DISTINCT order_number) AS orders, count(DISTINCT customer_id) AS customers,
           coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(amount), 0)::BIGINT AS amount
    FROM {{sales_lines}} WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT m.*, (sum(m.amount) OVER (ORDER BY m.order_month))::BIGINT AS running_amount,
       m.amount - p.amount AS month_change, m.amount - y.amount AS year_change
FROM months m
LEFT JOIN months p ON p.order_month + INTERVAL 1 MONTH = m.order_month
LEFT JOIN months y ON y.order_month + INTERVAL 1 YEAR = m.order_month
