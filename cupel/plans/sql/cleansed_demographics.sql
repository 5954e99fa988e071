-- The silver ERP customers, each with the bronze row it came from.
SELECT CASE WHEN upper(d.cid[:3]) = 'NAS' THEN regexp_replace(d.cid[4:], ' {4,}$', '   ')
            ELSE d.cid END AS cid,
       CASE WHEN d.bdate BETWEEN DATE '1924-01-01' AND DATE '2026-01-01' THEN d.bdate END AS bdate,
       coalesce(MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}
           [upper(trim(regexp_replace(d.gen, '[\r\n]', '', 'g'), ' '))], 'n/a') AS gen,
       d AS raw
FROM erp_cust_az12 d
