-- Every data line of a known file with its fields, and the reason if it is rejected.
WITH split AS (
    SELECT l.*, k.table_name, k.names, k.kinds,
           string_split(line_text, ',') AS fields,
           [trim(replace(f, chr(13), ''), ' ') FOR f IN string_split(line_text, ',')] AS bare
    FROM extract_lines l JOIN {{known_files}} k USING (file_name)
    WHERE line_no <> 1 AND trim(line_text, ' ' || chr(13)) <> ''
), faults AS (
    SELECT *,
           [names[i] FOR i IN range(1, len(names) + 1) IF bare[i] <> '' AND CASE kinds[i]
               WHEN 'i' THEN NOT regexp_full_match(bare[i], '[+-]?[0-9]{1,18}')
               WHEN 'd' THEN NOT regexp_full_match(bare[i], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   OR starts_with(bare[i], '0000') OR try_cast(bare[i] AS DATE) IS NULL
           END] AS unreadable,
           [names[i] FOR i IN range(1, len(names) + 1)
               IF length(fields[i]) > CASE kinds[i] WHEN 't' THEN 50 WHEN 'w' THEN 100 END
           ] AS overlong
    FROM split
)
SELECT delivery_no, file_name, table_name, line_no, line_text, bare,
       [nullif(f, '') FOR f IN fields] AS texts,
       CASE WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN len(unreadable) > 0 THEN 'bad_value'
            WHEN len(overlong) > 0 THEN 'too_long' END AS reason,
       CASE WHEN len(fields) = len(names) THEN coalesce(unreadable[1], overlong[1]) END
           AS column_name
FROM faults
