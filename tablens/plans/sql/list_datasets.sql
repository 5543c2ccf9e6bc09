-- Every listed file with its dataset id, extension and size, ranked smallest first.
SELECT path, regexp_extract(path, '[^/]*$') AS file_name,
       split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS dataset_id,
       CASE WHEN strpos(regexp_extract(path, '[^/]*$'), '.') > 0
            THEN substr(regexp_extract(path, '[^/]*$'), strpos(regexp_extract(path, '[^/]*$'), '.') + 1)
            ELSE '' END AS extension,
       size_bytes,
       CAST(row_number() OVER (ORDER BY size_bytes, path) AS INTEGER) AS position
FROM dataset_files
