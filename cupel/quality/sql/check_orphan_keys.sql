SELECT dimension, unknown_key, count(*) AS line_count, coalesce(sum(amount), 0)::BIGINT AS amount,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM (
    SELECT unnest(['customers', 'products']) AS dimension,
           unnest([customer_id::VARCHAR, product_number]) AS unknown_key,
           unnest([customer_found, product_found]) AS found, order_date, amount
    FROM {{gold_fact_sales}}
)
WHERE unknown_key IS NOT NULL AND NOT found
GROUP BY ALL
