SELECT delivery_no, file_name,
       CASE WHEN lower(regexp_replace(line_text, '^\x{FEFF}|[ \r]', '', 'g')) = header
                THEN 'repeated_header'
            WHEN reason <> 'field_count' THEN reason
            WHEN len(texts) < len(names) THEN 'cut_short'
            WHEN len(string_split(regexp_replace(line_text, '"[^"]*"', '', 'g'), ',')) = len(names)
                THEN 'quoted_comma'
            WHEN len(string_split(rtrim(line_text, ', ' || chr(13)), ',')) <= len(names)
                THEN 'extra_fields'
            WHEN len(texts) % len(names) = 0 OR (len(texts) - 1) % (len(names) - 1) = 0
                 OR regexp_matches(line_text, '\r.*,') THEN 'run_together'
            ELSE 'extra_fields' END AS cause,
       column_name, count(*) AS line_count, min(line_no) AS first_line_no
FROM {{judged_lines}} JOIN {{known_files}} USING (file_name)
WHERE reason IS NOT NULL
GROUP BY ALL
