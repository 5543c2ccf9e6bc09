-- Each dataset file with the smallest of its catalog titles and the number of distinct titles.
WITH ds AS (
    SELECT path, split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS dataset_id
    FROM dataset_files WHERE path LIKE '%.gz' AND size_bytes > 0
)
SELECT d.path, d.dataset_id, min(c.title) AS dataset_name, count(DISTINCT c.title) AS n_titles
FROM ds d LEFT JOIN dataset_catalog c ON c.dataset_id = d.dataset_id
GROUP BY d.path, d.dataset_id
