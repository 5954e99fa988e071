SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
       count(*) FILTER (raw.a IS DISTINCT FROM sls_sales) AS repaired_lines,
       coalesce(sum(raw.a), 0)::BIGINT AS stated_amount,
       coalesce(sum(sls_sales) FILTER (raw.a IS NULL), 0)::BIGINT AS filled_amount,
       coalesce(sum(sls_sales - raw.a), 0)::BIGINT AS changed_amount,
       coalesce(sum(-raw.a) FILTER (sls_sales IS NULL), 0)::BIGINT AS nulled_amount,
       coalesce(sum(sls_sales), 0)::BIGINT AS silver_amount
FROM {{cleansed_sales}}
GROUP BY ALL
