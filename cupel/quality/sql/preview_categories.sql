SELECT id, cat, subcat,
       CASE WHEN length(rtrim(raw.maintenance, ' ')) = 4 THEN 'Yes' ELSE raw.maintenance END
           AS maintenance
FROM {{cleansed_categories}}
