WITH purchases AS (
    SELECT *,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month
    FROM {{sales_lines}} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT customer_id) AS customers, cohort_size, customers / cohort_size AS retention,
       coalesce(sum(amount), 0)::BIGINT AS amount
FROM purchases JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
