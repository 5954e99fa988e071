SELECT cid, cntry FROM {{cleansed_locations}}
