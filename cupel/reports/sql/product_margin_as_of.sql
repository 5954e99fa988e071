WITH lines AS (
    SELECT *, row_number() OVER () AS line FROM {{sales_lines}}
    WHERE product_number IS NOT NULL AND order_date IS NOT NULL
      AND quantity IS NOT NULL AND amount IS NOT NULL
), costed AS (
    SELECT lines.*, prd_cost FROM lines LEFT JOIN {{silver_products_load}}
        ON upper(rtrim(prd_key_order, ' ')) = product_number AND prd_start_dt <= order_date
    QUALIFY row_number() OVER (
        PARTITION BY line ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC) = 1
)
SELECT *, amount - cost AS margin FROM (
    SELECT product_number, year(order_date)::INT AS order_year, count(*) AS line_count,
           count(*) - count(prd_cost) AS uncosted_lines,
           coalesce(sum(amount) FILTER (prd_cost IS NOT NULL), 0)::BIGINT AS amount,
           coalesce(sum(quantity * prd_cost), 0)::BIGINT AS cost
    FROM costed GROUP BY ALL
)
