-- All single columns and pairs of columns without NULL and without two lines that agree in them.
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
n AS (SELECT path, count(*) AS n_rows FROM lines JOIN head USING (path) WHERE line_no <> 0 GROUP BY path),
singles AS (
    SELECT path, column_position AS a FROM cells JOIN n USING (path) GROUP BY path, column_position
    HAVING count(DISTINCT value) = any_value(n_rows)
),
pairs AS (
    SELECT x.path, x.column_position AS a, y.column_position AS b
    FROM cells x JOIN cells y ON x.path = y.path AND x.line_no = y.line_no AND x.column_position < y.column_position
    JOIN n ON n.path = x.path
    WHERE NOT EXISTS (SELECT 1 FROM singles s WHERE s.path = x.path AND s.a IN (x.column_position, y.column_position))
    GROUP BY ALL
    HAVING count(DISTINCT CASE WHEN x.value IS NOT NULL AND y.value IS NOT NULL THEN {'x': x.value, 'y': y.value} END) = any_value(n_rows)
),
keys AS (SELECT path, [a] AS k, 1 AS size FROM singles UNION ALL SELECT path, [a, b], 2 FROM pairs)
SELECT n.path, split_part(regexp_extract(n.path, '[^/]*$'), '.', 1) AS dataset_id, n_rows,
       coalesce(list(k ORDER BY size, k) FILTER (WHERE k IS NOT NULL), []) AS keys
FROM n LEFT JOIN keys USING (path) GROUP BY ALL
