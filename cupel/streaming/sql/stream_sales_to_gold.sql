SELECT order_number, product_number, customer_id, order_date, amount, quantity, price,
       coalesce(c.country, 'n/a') AS country, coalesce(p.category, 'n/a') AS category
FROM {{sales_lines}}
LEFT JOIN {{gold_dim_customers}} c USING (customer_id)
LEFT JOIN {{gold_dim_products}} p USING (product_number)
