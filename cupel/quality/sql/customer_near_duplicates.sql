WITH people AS (
    SELECT customer_id, birth_date, country, lower(first_name || ' ' || last_name) AS name
    FROM {{gold_dim_customers}} WHERE country <> 'n/a' AND first_name <> '' AND last_name <> ''
), pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
           string_split(a.name, '') AS x, string_split(b.name, '') AS y,
           list_sort(list_distinct(string_split(a.name || b.name, ''))) AS alphabet
    FROM people a JOIN people b USING (birth_date, country) WHERE a.customer_id < b.customer_id
)
-- levenshtein counts bytes, so each pair is first rewritten in an alphabet of one-byte characters.
SELECT * FROM (
    SELECT customer_id_a, customer_id_b, levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN y], ''))::INT AS distance
    FROM pairs
) WHERE distance <= 2
