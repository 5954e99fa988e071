SELECT order_number, s.product_number, product_id, s.customer_id, order_date, ship_date, due_date,
       amount, quantity, price, c.customer_id IS NOT NULL AS customer_found,
       p.product_number IS NOT NULL AS product_found
FROM {{sales_lines}} s
LEFT JOIN {{gold_dim_customers}} c ON c.customer_id = s.customer_id
LEFT JOIN {{gold_dim_products}} p ON p.product_number = s.product_number
