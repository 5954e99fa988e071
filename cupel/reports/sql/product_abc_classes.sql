WITH revenue AS (
    SELECT product_number, sum(s.amount) AS amount FROM {{sales_lines}} s
    WHERE product_number IS NOT NULL GROUP BY ALL HAVING sum(s.amount) > 0
), ranked AS (
    SELECT *, row_number() OVER best AS position, sum(amount) OVER best AS running,
           sum(amount) OVER () AS total
    FROM revenue WINDOW best AS (ORDER BY amount DESC, product_number)
)
SELECT product_number, amount::BIGINT AS amount, position, running / total AS cumulative_share,
       CASE WHEN (running - amount) * 100 < total * 80 THEN 'A'
            WHEN (running - amount) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
