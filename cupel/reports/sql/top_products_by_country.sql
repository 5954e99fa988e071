WITH totals AS (
    SELECT coalesce(c.country, 'n/a') AS country, year(order_date)::INT AS order_year,
           product_number,
           coalesce(sum(amount), 0)::BIGINT AS amount,
           coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM {{sales_lines}} LEFT JOIN {{gold_dim_customers}} c USING (customer_id)
    WHERE product_number IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
SELECT country, order_year,
       row_number() OVER (PARTITION BY country, order_year
           ORDER BY amount DESC, product_number)::INT
           AS position,
       product_number, amount, quantity
FROM totals QUALIFY position <= 10
