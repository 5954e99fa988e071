-- The silver product versions, each with the bronze row it came from.
SELECT prd_id, prd_key, prd_key[:5] AS prd_cat_id,
       regexp_replace(prd_key, '^[^-]*-[^-]*-', '')[:length(rtrim(prd_key, ' '))] AS prd_key_order,
       CASE WHEN len(string_split(rtrim(p.prd_nm, ' '), ' ')) > 2
            THEN hyphenated.replace('--', '-').replace('--', '-') ELSE hyphenated END AS prd_nm,
       coalesce(cost, 0) AS prd_cost,
       coalesce(MAP {'T': 'Touring', 'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales'}
           [upper(trim(p.prd_line, ' '))], 'n/a') AS prd_line,
       prd_start_dt, next_start_dt - 1 AS prd_end_dt, p AS raw
FROM (
    SELECT *, replace(prd_nm, ' ', '-') AS hyphenated,
           try_cast(regexp_extract(prd_cost, '^ *([+-]?[0-9]{1,9}) *$', 1) AS BIGINT) AS cost
    FROM {{product_timeline}}
) p
