-- Values without a reading in columns of which 90 % of the cells, but not all, read as reals or as dates.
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
texts AS (
    SELECT *, trim(value) AS t, split_part(trim(value), ' ', 1) AS h FROM cells WHERE value IS NOT NULL
),
readings AS (
    SELECT *, regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND coalesce(isfinite(try_cast(t AS DOUBLE)), false) AS is_real,
           regexp_full_match(h, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(h, '%m/%d/%Y') IS NOT NULL AS is_date
    FROM texts
),
shares AS (
    SELECT path, column_position, count_if(is_real) / count(*) AS r, count_if(is_date) / count(*) AS d
    FROM readings GROUP BY ALL
)
SELECT path, column_position, column_name, CASE WHEN r >= 0.9 AND r < 1 THEN 'real' ELSE 'date' END AS main_type, value,
       count(*) AS value_count
FROM readings JOIN shares USING (path, column_position)
WHERE (r >= 0.9 AND r < 1 AND NOT is_real) OR (d >= 0.9 AND d < 1 AND NOT is_date)
GROUP BY ALL
