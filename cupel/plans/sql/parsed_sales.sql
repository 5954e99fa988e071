-- The raw sales lines with their dates, amount a, quantity q and price p as read.
SELECT * EXCLUDE (days, numbers), days[1] AS ordered, days[2] AS shipped, days[3] AS due,
       numbers[1] AS a, numbers[2] AS q, numbers[3] AS p
FROM (
    SELECT *,
           [CASE WHEN regexp_full_match(t, ' *([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}) *')
                  AND NOT starts_with(trim(t), '0000')
                 THEN try_strptime(replace(trim(t), '-', ''), '%Y%m%d')::DATE END
            FOR t IN [sls_order_dt, sls_ship_dt, sls_due_dt]] AS days,
           [try_cast(regexp_extract(t, '^ *([+-]?[0-9]{1,9}) *$', 1) AS BIGINT)
            FOR t IN [sls_sales, sls_quantity, sls_price]] AS numbers
    FROM crm_sales_details
)
