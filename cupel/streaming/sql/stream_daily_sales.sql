SELECT order_date, count(*) AS line_count, coalesce(sum(s.quantity), 0)::BIGINT AS quantity,
       coalesce(sum(s.amount), 0)::BIGINT AS amount, max(s.amount) AS max_amount
FROM {{sales_lines}} s GROUP BY ALL
