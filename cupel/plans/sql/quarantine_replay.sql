WITH original AS {{judged_lines}},
verdicts AS (
    SELECT DISTINCT delivery_no, file_name, line_no, line_text, reason,
           array_to_string([coalesce(CASE kinds[i]
               WHEN 'i' THEN try_cast(bare[i] AS BIGINT)::VARCHAR
               WHEN 'd' THEN bare[i] ELSE texts[i] END, '')
               FOR i IN range(1, len(names) + 1)], ',') AS row_text
    FROM (WITH extract_lines AS (FROM extract_corrections) FROM {{judged_lines}})
    JOIN {{known_files}} USING (file_name)
), attempts AS (
    -- A blank correction has no verdict.
    FROM extract_corrections LEFT JOIN verdicts USING (delivery_no, file_name, line_no, line_text)
), settled AS (
    FROM attempts WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY delivery_no, file_name, line_no ORDER BY batch_no, line_text) = 1
), last_attempts AS (
    FROM attempts
    QUALIFY row_number() OVER (
        PARTITION BY delivery_no, file_name, line_no ORDER BY batch_no DESC, line_text DESC) = 1
), accepted AS (
    SELECT delivery_no, file_name, count(*) - count(reason) AS n FROM original GROUP BY ALL
)
SELECT delivery_no, file_name, line_no,
       CASE WHEN s.row_text IS NOT NULL THEN 'replayed'
            WHEN s.batch_no IS NOT NULL THEN 'withdrawn' ELSE 'quarantined' END AS outcome,
       s.batch_no, CASE WHEN s.batch_no IS NULL THEN coalesce(l.reason, o.reason) END AS reason,
       s.row_text, n + count(s.row_text) OVER (PARTITION BY delivery_no, file_name) AS table_rows
FROM original o
JOIN accepted USING (delivery_no, file_name)
LEFT JOIN settled s USING (delivery_no, file_name, line_no)
LEFT JOIN last_attempts l USING (delivery_no, file_name, line_no)
WHERE o.reason IS NOT NULL
