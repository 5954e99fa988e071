-- The silver categories, each with its corrected flag and the bronze row it came from.
SELECT replace(trim(c.id, ' '), '_', '-') AS id, cat, subcat,
       CASE WHEN upper(trim(c.maintenance, ' ')) = 'YES' OR length(rtrim(c.maintenance, ' ')) = 3
                THEN 'Yes'
            WHEN upper(trim(c.maintenance, ' ')) = 'NO' OR length(rtrim(c.maintenance, ' ')) = 2
                THEN 'No'
            ELSE 'n/a' END AS maintenance,
       coalesce(MAP {'YES': 'Yes', 'NO': 'No'}
           [upper(trim(regexp_replace(c.maintenance, '[\r\n]', '', 'g'), ' '))],
           'n/a') AS corrected,
       c AS raw
FROM erp_px_cat_g1v2 c
