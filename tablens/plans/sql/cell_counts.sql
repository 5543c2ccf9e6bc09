-- Non-empty and empty cells of every service request column (load time excluded).
WITH src AS (
    SELECT * EXCLUDE (loaded_at) REPLACE (CAST(unique_key AS VARCHAR) AS unique_key)
    FROM service_requests
),
cells AS (
    SELECT * FROM src UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
readings AS (
    SELECT column_name, value,
           CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(value, ' ') AS BIGINT) END AS i,
           CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(value, ' ') AS DOUBLE))
                THEN TRY_CAST(trim(value, ' ') AS DOUBLE) END AS r,
           CASE WHEN regexp_full_match(split_part(trim(value, ' '), ' ', 1),
                                       '(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/[0-9]{4}')
                THEN CAST(try_strptime(split_part(trim(value, ' '), ' ', 1), '%m/%d/%Y') AS DATE) END AS d
    FROM cells
)
SELECT column_name, count(value) AS number_non_empty_cells, count(*) - count(value) AS number_empty_cells
FROM cells GROUP BY column_name
