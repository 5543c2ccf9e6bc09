-- Datasets without a title, catalog ids without a dataset file, and ids with several titles.
WITH ds AS (
    SELECT DISTINCT split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS dataset_id
    FROM dataset_files WHERE path LIKE '%.gz' AND size_bytes > 0
),
cat AS (SELECT dataset_id, count(DISTINCT title) AS n_titles FROM dataset_catalog GROUP BY dataset_id),
both_ AS (
    SELECT coalesce(d.dataset_id, c.dataset_id) AS dataset_id, d.dataset_id IS NOT NULL AS has_file,
           c.dataset_id IS NOT NULL AS in_catalog, coalesce(c.n_titles, 0) AS n_titles
    FROM ds d FULL OUTER JOIN cat c ON c.dataset_id = d.dataset_id
)
SELECT dataset_id, 'no_title' AS issue, n_titles FROM both_ WHERE has_file AND n_titles = 0
UNION ALL SELECT dataset_id, 'no_file', n_titles FROM both_ WHERE NOT has_file AND in_catalog
UNION ALL SELECT dataset_id, 'many_titles', n_titles FROM both_ WHERE n_titles > 1
