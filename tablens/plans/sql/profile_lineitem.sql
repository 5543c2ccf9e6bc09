-- Generic profile of every lineitem column read as its standard text.
WITH src AS (
    SELECT CAST(l_orderkey AS VARCHAR) AS l_orderkey, CAST(l_partkey AS VARCHAR) AS l_partkey,
           CAST(l_suppkey AS VARCHAR) AS l_suppkey, CAST(l_linenumber AS VARCHAR) AS l_linenumber,
           CAST(l_quantity AS VARCHAR) AS l_quantity, CAST(l_extendedprice AS VARCHAR) AS l_extendedprice,
           CAST(l_discount AS VARCHAR) AS l_discount, CAST(l_tax AS VARCHAR) AS l_tax,
           l_returnflag, l_linestatus, strftime(l_shipdate, '%Y-%m-%d %H:%M:%S') AS l_shipdate
    FROM lineitem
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
, vc AS (
    SELECT column_name, value, count(*) AS value_count FROM cells
    WHERE value IS NOT NULL GROUP BY column_name, value
),
lists AS (
    SELECT column_name,
           count(*) AS number_distinct_values,
           list(value ORDER BY value_count DESC, value)[1:5] AS frequent_values,
           list(value ORDER BY length(value), value)[1:5] AS shortest_values,
           list(value ORDER BY length(value) DESC, value)[1:5] AS longest_values
    FROM vc GROUP BY column_name
),
names AS (
    SELECT name AS column_name, CAST(cid + 1 AS INTEGER) AS column_position
    FROM pragma_table_info('lineitem')
)
SELECT n.column_position, n.column_name, s.number_non_empty_cells, s.number_empty_cells,
       coalesce(l.number_distinct_values, 0) AS number_distinct_values,
       coalesce(l.frequent_values, []) AS frequent_values,
       s.integer_count, s.integer_min, s.integer_max, s.integer_mean, s.integer_stddev,
       s.real_count, s.real_min, s.real_max, s.real_mean, s.real_stddev,
       s.date_count, s.date_min, s.date_max, s.text_count, s.text_average_length,
       CASE WHEN s.text_count IS NOT NULL THEN l.shortest_values END AS shortest_values,
       CASE WHEN s.text_count IS NOT NULL THEN l.longest_values END AS longest_values
FROM names n JOIN stats s USING (column_name) LEFT JOIN lists l USING (column_name)
