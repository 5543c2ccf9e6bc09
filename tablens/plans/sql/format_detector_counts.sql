-- Per extract, cells matching each format detector (zero counts included).
WITH c AS (SELECT file_name, value AS v, lower(value) AS lv FROM column_extracts),
m AS (
    SELECT file_name,
        count(*) FILTER (WHERE regexp_full_match(lv, '1[01][0-9]{3}')) AS zip_code,
        count(*) FILTER (WHERE regexp_full_match(lv, '[\t\n\x0B\f\r ]*(\+?[0-9]{1,3})?[-. (]*[0-9]{3}[-. )]*[0-9]{3}[-. ]*[0-9]{4}( *x[0-9]+)?[\t\n\x0B\f\r ]*')) AS phone_number,
        count(*) FILTER (WHERE regexp_full_match(lv, '\(40\.[0-9]+[,\t\n\x0B\f\r ]{1,2}-7[34]\.[0-9]+\)')) AS lat_lon_cord,
        count(*) FILTER (WHERE @@website@@) AS website,
        count(*) FILTER (WHERE regexp_full_match(v, '[A-Z][0-9A-Z]-[-A-Za-z0-9_]+')) AS building_classification,
        count(*) FILTER (WHERE regexp_full_match(v, '[A-Z]\.?')) AS MiddleInitial
    FROM c GROUP BY file_name
)
SELECT file_name, semantic_type, match_count FROM m
UNPIVOT (match_count FOR semantic_type IN (zip_code, phone_number, lat_lon_cord, website, building_classification, MiddleInitial))
