SELECT cid, bdate, gen FROM {{cleansed_demographics}}
