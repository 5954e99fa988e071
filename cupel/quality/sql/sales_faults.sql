-- The raw sales lines with the list of their date faults and their first amount fault.
SELECT *,
       [f FOR f IN [
           CASE WHEN ordered IS NULL AND trim(sls_order_dt, ' ') <> '0' THEN 'order_unreadable' END,
           CASE WHEN shipped IS NULL AND trim(sls_ship_dt, ' ') <> '0' THEN 'ship_unreadable' END,
           CASE WHEN due IS NULL AND trim(sls_due_dt, ' ') <> '0' THEN 'due_unreadable' END,
           CASE WHEN shipped < ordered THEN 'ship_before_order' END,
           CASE WHEN due < ordered THEN 'due_before_order' END
       ] IF f IS NOT NULL] AS date_faults,
       CASE WHEN list_count([a, q, p]) < list_count([sls_sales, sls_quantity, sls_price])
                THEN 'unreadable'
            WHEN list_count([a, q, p]) < 3 THEN 'missing'
            WHEN a <= 0 OR q <= 0 OR p <= 0 THEN 'not_positive'
            WHEN a <> q * p THEN 'mismatch' END AS amount_fault
FROM {{parsed_sales}}
