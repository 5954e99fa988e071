SELECT cid, length(rtrim(cid, ' '))::INT AS length_ FROM erp_loc_a101 WHERE length_ <> 11
