SELECT min(spelling) AS gen, length(min(spelling))::INT AS length_
FROM (SELECT trim(gen, ' ') AS spelling FROM erp_cust_az12) GROUP BY upper(spelling)
