SELECT cid, corrected AS cntry FROM {{cleansed_locations}}
