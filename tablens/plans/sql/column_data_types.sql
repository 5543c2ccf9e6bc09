-- Type blocks of each service request column with their cell counts.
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
),
stats AS (
    SELECT column_name,
           count(value) AS number_non_empty_cells,
           count(*) - count(value) AS number_empty_cells,
           nullif(count(i), 0) AS integer_count, min(i) AS integer_min, max(i) AS integer_max,
           avg(i) AS integer_mean, stddev_samp(i) AS integer_stddev,
           nullif(count(r), 0) AS real_count, min(r) AS real_min, max(r) AS real_max,
           avg(r) AS real_mean, stddev_samp(r) AS real_stddev,
           nullif(count(d), 0) AS date_count, min(d) AS date_min, max(d) AS date_max,
           CASE WHEN count(value) > 0 AND count(r) < count(value) THEN count(value) END AS text_count,
           CASE WHEN count(value) > 0 AND count(r) < count(value) THEN avg(length(value)) END AS text_average_length
    FROM readings GROUP BY column_name
)
SELECT column_name, type, type_order, cell_count FROM (
    SELECT column_name, 'INTEGER (LONG)' AS type, 1 AS type_order, integer_count AS cell_count FROM stats
    UNION ALL SELECT column_name, 'REAL', 2, real_count FROM stats
    UNION ALL SELECT column_name, 'DATE/TIME', 3, date_count FROM stats
    UNION ALL SELECT column_name, 'TEXT', 4, text_count FROM stats
) WHERE cell_count > 0
