SELECT cid, cntry_old,
       CASE WHEN initial = 'U' AND size IN (3, 4, 14) THEN 'United States'
            WHEN initial = 'G' AND size IN (3, 8) THEN 'Germany'
            WHEN initial = 'C' AND size = 7 THEN 'Canada'
            WHEN initial = 'F' AND size = 7 THEN 'France'
            WHEN size IN (10, 15) THEN cntry_old
            ELSE 'n/a' END AS cntry
FROM (SELECT cid, raw.cntry AS cntry_old, upper(raw.cntry[1]) AS initial,
             length(rtrim(raw.cntry, ' ')) AS size
      FROM {{cleansed_locations}})
