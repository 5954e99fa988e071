WITH all_versions AS (
    SELECT *, DATE '-infinity' AS extract_dt FROM crm_sales_details
    UNION ALL FROM crm_sales_updates WHERE sls_ord_num IS NOT NULL
), lines AS (
    SELECT sls_ord_num, raw.extract_dt AS posted_on, coalesce(sls_sales, 0) AS amount,
           date_trunc('month', sls_order_dt)::DATE AS order_month
    FROM (WITH crm_sales_details AS (FROM all_versions) FROM {{cleansed_sales}})
), lives AS (
    SELECT *, coalesce(
        (SELECT min(extract_dt) FROM crm_sales_updates u
         WHERE u.sls_ord_num = l.sls_ord_num AND u.extract_dt > l.posted_on),
        DATE 'infinity') AS withdrawn_on
    FROM lines l
)
SELECT extract_dt, order_month,
       count(*) FILTER (posted_on = extract_dt) AS posted_lines,
       count(*) FILTER (withdrawn_on = extract_dt) AS withdrawn_lines,
       sum(CASE extract_dt WHEN posted_on THEN amount WHEN withdrawn_on THEN -amount ELSE 0 END)
           ::BIGINT AS amount_change,
       count(*) FILTER (withdrawn_on > extract_dt) AS month_lines,
       sum(CASE WHEN withdrawn_on > extract_dt THEN amount ELSE 0 END)::BIGINT AS month_amount
FROM lives
JOIN (SELECT DISTINCT extract_dt FROM crm_sales_updates)
    ON extract_dt BETWEEN posted_on AND withdrawn_on
GROUP BY extract_dt, order_month
HAVING posted_lines + withdrawn_lines > 0
