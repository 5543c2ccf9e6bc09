-- Manifest entries in order, with dataset, column, delivery status and cell count.
WITH e AS (
    SELECT line_no, unnest(regexp_extract_all(line, '''([^'']*)''', 1)) AS file_name,
           unnest(range(1, len(regexp_extract_all(line, '''([^'']*)''', 1)) + 1)) AS pos
    FROM extract_manifest
),
cells AS (SELECT file_name, count(*) AS cells FROM column_extracts GROUP BY file_name)
SELECT row_number() OVER (ORDER BY line_no, pos) AS position, e.file_name,
       split_part(e.file_name, '.', 1) AS dataset_id,
       regexp_extract(e.file_name, '^[^.]*\.(.*)\.[^.]*\.[^.]*$', 1) AS column_name,
       c.cells IS NOT NULL AS delivered, coalesce(c.cells, 0) AS cells
FROM e LEFT JOIN cells c USING (file_name)
