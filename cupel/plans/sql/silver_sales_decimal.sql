-- Measures are worked out in whole hundredths, and rounded with halves away from zero.
WITH hundredths AS (
    SELECT *, cents[1] AS ac, cents[2] AS qc, cents[3] AS pc
    FROM (
        SELECT *, [
            CASE WHEN regexp_full_match(t, ' *[+-]?[0-9]{1,9}(\.[0-9]+)? *')
                 THEN CASE WHEN contains(t, '-') THEN -1 ELSE 1 END
                      * (((regexp_extract(t, '[0-9]+')
                           || rpad(regexp_extract(t, '\.([0-9]+)', 1), 3, '0'))::HUGEINT + 5) // 10)
            END FOR t IN [sls_sales, sls_quantity, sls_price]] AS cents
        FROM {{parsed_sales}}
    )
), derived AS (
    SELECT *, sign(qc) * ((abs(qc * pc) + 50) // 100) AS product,
           sign(ac * qc) * ((200 * abs(ac) + abs(qc)) // nullif(2 * abs(qc), 0)) AS quotient
    FROM hundredths
)
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       ordered AS sls_order_dt, shipped AS sls_ship_dt, due AS sls_due_dt,
       (CASE WHEN ac IS NULL OR ac <= 0 OR ac <> product THEN product ELSE ac END::DECIMAL(24, 0)
           * 0.01)::DECIMAL(21, 2) AS sls_sales,
       (qc::DECIMAL(24, 0) * 0.01)::DECIMAL(21, 2) AS sls_quantity,
       (CASE WHEN pc > 0 THEN pc ELSE quotient END::DECIMAL(24, 0) * 0.01)::DECIMAL(21, 2)
           AS sls_price
FROM derived
