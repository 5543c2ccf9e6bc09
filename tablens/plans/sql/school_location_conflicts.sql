-- Schools listed more than once in the directory, with their distinct postcodes.
SELECT dbn, count(*) AS n_rows, count(DISTINCT postcode) AS n_postcodes,
       coalesce(list_sort(list_distinct(list(postcode) FILTER (WHERE postcode IS NOT NULL))), []) AS postcodes,
       count(DISTINCT postcode) > 1 AS conflict
FROM school_locations GROUP BY dbn HAVING count(*) > 1
