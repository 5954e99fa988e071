SELECT customer_id, country, count(DISTINCT order_number) AS orders,
       count(DISTINCT product_number) AS products, coalesce(sum(s.quantity), 0)::BIGINT AS quantity,
       coalesce(sum(s.amount), 0)::BIGINT AS amount, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       (DATE '2026-01-01' - max(order_date))::INT AS recency_days,
       coalesce(sum(s.amount), 0) / nullif(orders, 0) AS avg_order_value
FROM {{gold_dim_customers}} LEFT JOIN {{sales_lines}} s USING (customer_id)
GROUP BY customer_id, country
