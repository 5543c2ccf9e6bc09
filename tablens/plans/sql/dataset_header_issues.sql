-- Empty, repeated and dotted header names.
WITH ds AS (
    SELECT path, split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS dataset_id, size_bytes
    FROM dataset_files WHERE path LIKE '%.gz' AND size_bytes > 0
),
lines AS (
    SELECT DISTINCT l.path, d.dataset_id, l.line_no, l.line FROM dataset_lines l JOIN ds d USING (path)
),
head AS (SELECT dataset_id, path, string_split(line, chr(9)) AS header FROM lines WHERE line_no = 0),
data AS (
    SELECT l.dataset_id, l.line_no, l.line, string_split(l.line, chr(9)) AS f, h.header
    FROM lines l JOIN head h USING (path) WHERE l.line_no <> 0
),
cells AS (
    SELECT dataset_id, line_no, CAST(k AS INTEGER) AS column_position, header[k] AS column_name,
           nullif(f[k], '') AS value
    FROM data CROSS JOIN LATERAL (SELECT unnest(range(1, len(header) + 1)) AS k)
),
cols AS (
    SELECT dataset_id, CAST(k AS INTEGER) AS column_position, header[k] AS column_name
    FROM head CROSS JOIN LATERAL (SELECT unnest(range(1, len(header) + 1)) AS k)
)
SELECT dataset_id, column_position, column_name, issue FROM (
    SELECT c.dataset_id, c.column_position, c.column_name, 'empty' AS issue FROM cols c WHERE trim(c.column_name, ' ') = ''
    UNION ALL
    SELECT c.dataset_id, c.column_position, c.column_name, 'repeated' FROM cols c
    WHERE (SELECT count(*) FROM cols o WHERE o.dataset_id = c.dataset_id AND o.column_name = c.column_name) > 1
    UNION ALL
    SELECT c.dataset_id, c.column_position, c.column_name, 'dotted' FROM cols c WHERE strpos(c.column_name, '.') > 0
)
