WITH lines AS (
    SELECT coalesce(c.country, 'n/a') AS country, coalesce(c.gender, 'n/a') AS gender,
           coalesce((year(birth_date) // 10 * 10)::VARCHAR, 'n/a') AS birth_decade,
           customer_id, order_number, amount
    FROM {{sales_lines}} LEFT JOIN {{gold_dim_customers}} c USING (customer_id)
)
SELECT country, gender, birth_decade, count(*) AS line_count,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_number) AS orders,
       coalesce(sum(amount), 0)::BIGINT AS amount
FROM lines GROUP BY CUBE (country, gender, birth_decade) HAVING count(*) > 0
