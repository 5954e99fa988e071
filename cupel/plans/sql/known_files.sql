-- The six files in load order. In kinds, i is a whole number, d a date, t text and w wide text.
SELECT step, file_name, table_name, string_split(header, ',') AS names, header, kinds
FROM (VALUES
    (1, 'cust_info.csv', 'crm_cust_info', 'itttttd',
        'cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date'),
    (2, 'prd_info.csv', 'crm_prd_info', 'ittttdd',
        'prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt'),
    (3, 'sales_details.csv', 'crm_sales_details', 'ttitttttt',
        'sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,'
        || 'sls_sales,sls_quantity,sls_price'),
    (4, 'CUST_AZ12.csv', 'erp_cust_az12', 'wdt', 'cid,bdate,gen'),
    (5, 'LOC_A101.csv', 'erp_loc_a101', 'tt', 'cid,cntry'),
    (6, 'PX_CAT_G1V2.csv', 'erp_px_cat_g1v2', 'tttt', 'id,cat,subcat,maintenance')
) AS files(step, file_name, table_name, kinds, header)
