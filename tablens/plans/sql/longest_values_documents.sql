-- Five shortest and five longest distinct document texts, with the mean length of all texts.
WITH vals AS (SELECT DISTINCT text AS value, length(text) AS value_length FROM documents WHERE text IS NOT NULL),
avg_len AS (SELECT avg(length(text)) AS avg_length FROM documents)
SELECT kind, rank, value, value_length, avg_length FROM (
    SELECT 'shortest' AS kind, value, value_length,
           row_number() OVER (ORDER BY value_length, value) AS rank FROM vals
    UNION ALL
    SELECT 'longest', value, value_length,
           row_number() OVER (ORDER BY value_length DESC, value) FROM vals
), avg_len WHERE rank <= 5
