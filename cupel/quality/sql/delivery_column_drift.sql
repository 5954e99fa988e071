WITH fields AS (
    SELECT delivery_no, file_name, unnest(names) AS column_name,
           unnest(string_split(line_text, ',')) AS field
    FROM extract_lines JOIN {{known_files}} USING (file_name)
    WHERE line_no <> 1 AND len(string_split(line_text, ',')) = len(names)
), shapes AS (
    SELECT delivery_no, file_name, column_name, count(*) AS n,
           field.regexp_replace('[ \r]', '', 'g').regexp_replace('\p{L}+', 'A', 'g')
                .regexp_replace('\b(19|20)\d\d(0[1-9]|1[0-2])(0[1-9]|[12]\d|3[01])\b', 'YMD', 'g')
                .regexp_replace('[0-9]', '9', 'g') AS shape
    FROM fields GROUP BY ALL
), totals AS (
    SELECT delivery_no, file_name, column_name, sum(n) AS n FROM shapes GROUP BY ALL
), compared AS (
    SELECT t.delivery_no, t.file_name, t.column_name, p.delivery_no AS previous_delivery_no,
           t.n::BIGINT AS line_count, p.n::BIGINT AS previous_line_count,
           sum(greatest(a.n * p.n - coalesce(b.n, 0) * t.n, 0)) / (t.n * p.n) AS distance
    FROM totals t
    ASOF JOIN totals p ON p.file_name = t.file_name AND p.column_name = t.column_name
                      AND t.delivery_no > p.delivery_no
    JOIN shapes a ON a.file_name = t.file_name AND a.column_name = t.column_name
                 AND a.delivery_no = t.delivery_no
    LEFT JOIN shapes b ON b.file_name = t.file_name AND b.column_name = t.column_name
                      AND b.delivery_no = p.delivery_no AND b.shape = a.shape
    GROUP BY t.delivery_no, t.file_name, t.column_name, p.delivery_no, t.n, p.n
)
SELECT *, distance > 0.25 AS drifted FROM compared
