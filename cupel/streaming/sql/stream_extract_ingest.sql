SELECT delivery_no, file_name, accepted AS accepted_lines, rejected AS rejected_lines,
       count(*) - accepted - rejected AS skipped_lines
FROM extract_lines SEMI JOIN {{known_files}} USING (file_name)
JOIN {{file_line_counts}} USING (delivery_no, file_name)
GROUP BY delivery_no, file_name, accepted, rejected
