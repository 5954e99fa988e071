SELECT id, cat, subcat, corrected AS maintenance FROM {{cleansed_categories}}
