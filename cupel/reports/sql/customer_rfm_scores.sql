WITH buyers AS (
    SELECT customer_id, (DATE '2026-01-01' - max(order_date))::INT AS recency_days,
           count(DISTINCT order_number) AS frequency, coalesce(sum(amount), 0)::BIGINT AS monetary
    FROM {{sales_lines}} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
