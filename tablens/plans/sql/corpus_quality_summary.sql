-- One quality line per dataset.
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
),
readings AS (
    SELECT dataset_id, line_no, column_position, column_name, value,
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
    SELECT c.dataset_id, c.column_position, c.column_name,
           count(value) AS number_non_empty_cells,
           count(line_no) - count(value) AS number_empty_cells,
           nullif(count(i), 0) AS integer_count, min(i) AS integer_min, max(i) AS integer_max,
           avg(i) AS integer_mean, stddev_samp(i) AS integer_stddev,
           nullif(count(r), 0) AS real_count, min(r) AS real_min, max(r) AS real_max,
           avg(r) AS real_mean, stddev_samp(r) AS real_stddev,
           nullif(count(d), 0) AS date_count, min(d) AS date_min, max(d) AS date_max,
           CASE WHEN count(value) > 0 AND count(r) < count(value) THEN count(value) END AS text_count,
           CASE WHEN count(value) > 0 AND count(r) < count(value) THEN avg(length(value)) END AS text_average_length
    FROM cols c LEFT JOIN readings r USING (dataset_id, column_position, column_name)
    GROUP BY ALL
)
, shape AS (
    SELECT h.dataset_id, count(d.line_no) AS n_rows, CAST(len(h.header) AS INTEGER) AS n_columns
    FROM head h LEFT JOIN data d USING (dataset_id) GROUP BY h.dataset_id, h.header
),
per AS (
    SELECT dataset_id, sum(number_empty_cells) AS empty_cells,
           CAST(count(integer_count) AS INTEGER) AS integer_columns,
           CAST(count(real_count) AS INTEGER) AS real_columns,
           CAST(count(date_count) AS INTEGER) AS date_columns,
           CAST(count(text_count) AS INTEGER) AS text_columns
    FROM stats GROUP BY dataset_id
),
names AS (SELECT dataset_id, min(title) AS dataset_name FROM dataset_catalog GROUP BY dataset_id)
SELECT s.dataset_id, n.dataset_name, s.n_rows, s.n_columns,
       CASE WHEN s.n_rows > 0 THEN p.empty_cells / (s.n_rows * s.n_columns) END AS empty_share,
       p.integer_columns, p.real_columns, p.date_columns, p.text_columns
FROM shape s JOIN per p USING (dataset_id) LEFT JOIN names n USING (dataset_id)
