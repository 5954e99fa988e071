SELECT column_name, min(value) AS value, count(*) AS row_count
FROM {{bronze_cells}} c
WHERE is_row
  AND column_name IN ('cst_marital_status', 'cst_gndr', 'gen', 'cat', 'subcat', 'maintenance')
GROUP BY column_name, upper(rtrim(c.value, ' '))
