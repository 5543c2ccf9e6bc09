-- Gzipped non-empty files ranked smallest first (no skip list, no limit).
SELECT path, split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS dataset_id, size_bytes,
       CAST(row_number() OVER (ORDER BY size_bytes, path) AS INTEGER) AS position
FROM dataset_files WHERE path LIKE '%.gz' AND size_bytes > 0
