WITH RECURSIVE items AS {{basket_items}},
baskets AS (SELECT count(DISTINCT basket) AS n FROM items),
holders(basket, products) AS (
    SELECT basket, [product] FROM items
    UNION ALL
    SELECT basket, list_append(products, product) AS longer
    FROM holders JOIN items USING (basket) WHERE product > products[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) >= (SELECT greatest(10, n / 2000) FROM baskets)
)
SELECT products, len(products)::INT AS set_size, count(*) AS orders,
       count(*) / (SELECT n FROM baskets) AS support
FROM holders WHERE len(products) > 1 GROUP BY products
