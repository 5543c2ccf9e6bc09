-- Values that their column also holds in a more frequent spelling: equal but for case and spaces, or one edit apart.
WITH ds AS (
    SELECT path FROM dataset_files WHERE path LIKE '%.gz' AND size_bytes > 0
),
lines AS (
    SELECT DISTINCT l.path, l.line_no, l.line FROM dataset_lines l JOIN ds USING (path)
),
head AS (SELECT path, string_split(line, chr(9)) AS header FROM lines WHERE line_no = 0),
cells AS (
    SELECT path, line_no, CAST(k AS INTEGER) AS column_position, header[k] AS column_name,
           nullif(string_split(line, chr(9))[k], '') AS value
    FROM lines JOIN head USING (path) CROSS JOIN LATERAL (SELECT unnest(range(1, len(header) + 1)) AS k)
    WHERE line_no <> 0
),
vals AS (
    SELECT path, column_position, column_name, value, count(*) AS value_count,
           regexp_replace(trim(lower(value), ' '), ' +', ' ', 'g') AS form
    FROM cells WHERE value IS NOT NULL AND NOT regexp_matches(value, '[0-9]') GROUP BY ALL
),
words AS (SELECT *, length(form) AS size FROM vals WHERE length(form) >= 5),
pairs AS (
    SELECT a.path, a.column_position, a.column_name, a.value, a.value_count, b.value AS main_value, b.value_count AS main_count
    FROM words a JOIN words b ON a.path = b.path AND a.column_position = b.column_position AND b.value_count > a.value_count
    WHERE CASE WHEN abs(a.size - b.size) <= 1 AND (left(a.form, (a.size - 1) // 2) = left(b.form, (a.size - 1) // 2)
                    OR right(a.form, (a.size - 2) // 2) = right(b.form, (a.size - 2) // 2))
               THEN damerau_levenshtein(a.form, b.form) <= 1 ELSE false END
)
SELECT * FROM pairs
QUALIFY row_number() OVER (PARTITION BY path, column_position, value ORDER BY main_count DESC, main_value) = 1
