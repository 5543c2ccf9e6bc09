-- Cells, distinct values and new values of each column for each month of loading.
WITH requests AS (
    SELECT * REPLACE (CAST(unique_key AS VARCHAR) AS unique_key)
    FROM (SELECT DISTINCT * FROM service_requests)
),
cells AS (
    SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS month, column_name, value
    FROM requests UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE loaded_at)))
),
firsts AS (SELECT column_name, value, min(month) AS first FROM cells WHERE value IS NOT NULL GROUP BY ALL)
SELECT month, column_name, count(*) AS n_cells, count(value) AS non_empty_cells, count(DISTINCT value) AS distinct_values,
       count(DISTINCT CASE WHEN first = month THEN value END) AS new_values, count_if(first = month) AS new_value_cells
FROM cells LEFT JOIN firsts USING (column_name, value) GROUP BY ALL
