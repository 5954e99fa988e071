WITH lines AS (
    SELECT order_date, ship_date, count(*) AS n, coalesce(sum(amount), 0) AS amount
    FROM {{sales_lines}}
    WHERE order_date IS NOT NULL AND (ship_date IS NULL OR ship_date >= order_date) GROUP BY ALL
), days AS (
    SELECT order_date AS calendar_date FROM lines UNION SELECT ship_date FROM lines
)
SELECT calendar_date, sum(if(order_date = calendar_date, n, 0))::BIGINT AS ordered_lines,
       sum(if(ship_date = calendar_date, n, 0))::BIGINT AS shipped_lines,
       sum(if(ship_date <= calendar_date, 0, n))::BIGINT AS open_lines,
       sum(if(ship_date <= calendar_date, 0, amount))::BIGINT AS open_amount
FROM days JOIN lines ON order_date <= calendar_date GROUP BY ALL
