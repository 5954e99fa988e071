SELECT id, cat, subcat, maintenance FROM {{cleansed_categories}}
