-- Extracts recognised by their column names.
WITH x AS (
    SELECT file_name, string_split(lower(regexp_extract(file_name, '^[^.]*\.(.*)\.[^.]*\.[^.]*$', 1)), '_') AS t,
           count(value) AS n
    FROM column_extracts GROUP BY file_name
)
SELECT file_name, 'person_name' AS semantic_type, n AS count FROM x
WHERE list_contains(t, 'name') AND (list_contains(t, 'first') OR list_contains(t, 'last'))
UNION ALL SELECT file_name, 'vehicle_body_type', n FROM x
WHERE list_contains(t, 'vehicle') AND list_contains(t, 'body') AND list_contains(t, 'type')
UNION ALL SELECT file_name, 'vehicle_type_code', n FROM x
WHERE list_contains(t, 'vehicle') AND list_contains(t, 'type') AND list_contains(t, 'code')
