SELECT column_name, min(c.value) AS value, length(rtrim(min(c.value), ' '))::INT AS len_
FROM {{bronze_cells}} c WHERE is_row AND column_name IN ('gen', 'cntry', 'maintenance')
GROUP BY column_name, upper(rtrim(c.value, ' '))
