WITH expected AS (
    SELECT delivery_no, unnest(range(1, 7)) AS step
    FROM (SELECT DISTINCT delivery_no FROM extract_lines)
), lines AS (
    SELECT *, trim(line_text, ' ' || chr(13)) = '' AS blank,
           lower(regexp_replace(line_text, '^\x{FEFF}|[ \r]', '', 'g')) AS as_header
    FROM extract_lines
)
SELECT delivery_no, file_name, count(line_no) > 0 AS present,
       count(*) FILTER (line_no = 1 AND as_header = header) > 0 AS header_ok,
       count(*) FILTER (line_no <> 1 AND NOT blank) AS data_lines,
       count(*) FILTER (line_no <> 1 AND blank) AS blank_lines,
       count(*) FILTER (ends_with(line_text, chr(13))) AS cr_lines,
       max(length(line_text))::INT AS longest_line
FROM expected JOIN {{known_files}} USING (step) LEFT JOIN lines USING (delivery_no, file_name)
GROUP BY ALL
