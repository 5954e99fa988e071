SELECT cid, bdate, coalesce(MAP {7: 'Female', 5: 'Male'}[length(rtrim(raw.gen, ' '))], 'n/a') AS gen
FROM {{cleansed_demographics}}
