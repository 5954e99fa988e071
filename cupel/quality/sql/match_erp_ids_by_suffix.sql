WITH ids AS (
    SELECT DISTINCT cid, upper(rtrim(cid, ' ')) AS folded FROM erp_cust_az12 WHERE cid IS NOT NULL
), cuts AS (
    SELECT *, unnest(range(length(folded))) AS cut FROM ids
), longest AS (
    SELECT cid, min(cut) AS cut FROM cuts
    WHERE substr(folded, cut + 1) IN (SELECT upper(rtrim(cst_key, ' ')) FROM crm_cust_info)
    GROUP BY ALL
)
SELECT cid, substr(folded, cut + 1) AS customer_number, left(folded, cut) AS prefix
FROM ids LEFT JOIN longest USING (cid)
