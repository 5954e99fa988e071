WITH lines AS (
    SELECT coalesce(c.country, 'n/a') AS country,
           date_trunc('month', order_date)::DATE AS order_month,
           CASE WHEN ship_date >= order_date THEN ship_date - order_date END AS wait,
           ship_date > due_date AS late
    FROM {{sales_lines}} LEFT JOIN {{gold_dim_customers}} c USING (customer_id)
    WHERE order_date IS NOT NULL
)
SELECT country, order_month, count(*) AS line_count, count(wait) AS shipped_lines,
       count(wait) FILTER (late) AS late_lines, avg(wait) AS avg_days,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) * 9 + 9) // 10]::INT AS p90_days
FROM lines GROUP BY ALL
