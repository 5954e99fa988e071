SELECT * FROM erp_cust_az12 WHERE ends_with(upper(rtrim(cid, ' ')), 'KN00020000')
