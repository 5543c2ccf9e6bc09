-- Fill and exact distinct counts of every service request column over distinct request ids.
WITH src AS (
    SELECT DISTINCT ON (unique_key) * EXCLUDE (loaded_at) REPLACE (CAST(unique_key AS VARCHAR) AS unique_key)
    FROM service_requests ORDER BY unique_key
),
cells AS (
    SELECT * FROM src UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(value) AS number_non_empty_cells, count(*) - count(value) AS number_empty_cells,
       count(DISTINCT value) AS number_distinct_values
FROM cells GROUP BY column_name
