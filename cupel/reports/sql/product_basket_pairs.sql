WITH items AS (SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM {{basket_items}})
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_both,
       a.orders AS orders_a, b.orders AS orders_b, count(*) / a.orders AS confidence,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders HAVING count(*) >= 3
