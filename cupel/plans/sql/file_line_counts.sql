-- The accepted and rejected lines of every known file that has any line.
SELECT f.delivery_no, f.file_name,
       count(j.line_no) FILTER (j.reason IS NULL) AS accepted, count(j.reason) AS rejected
FROM (SELECT DISTINCT delivery_no, file_name FROM extract_lines) f
LEFT JOIN {{judged_lines}} j ON j.delivery_no = f.delivery_no AND j.file_name = f.file_name
GROUP BY ALL
