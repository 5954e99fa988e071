WITH visits AS (
    SELECT DISTINCT customer_id, order_date, order_date - DATE '1970-01-01' AS day,
           order_date = min(order_date) OVER (PARTITION BY customer_id) AS is_first
    FROM {{sales_lines}} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT DISTINCT order_date, count(*) FILTER (is_first) OVER (PARTITION BY day) AS new_customers,
       count(*) OVER (PARTITION BY day) AS active_1d,
       count(DISTINCT customer_id) OVER (ORDER BY day RANGE 29 PRECEDING) AS active_30d,
       count(DISTINCT customer_id) OVER (ORDER BY day RANGE 364 PRECEDING) AS active_365d
FROM visits
