-- Per extract, cells matching the latitude, longitude and street address detectors.
WITH c AS (SELECT file_name, lower(value) AS lv FROM column_extracts),
m AS (
    SELECT file_name,
        count(*) FILTER (WHERE regexp_full_match(lv, '40\.[0-9]+')) AS Latitude,
        count(*) FILTER (WHERE regexp_full_match(lv, '-7[34]\.[0-9]+')) AS Longitude,
        count(*) FILTER (WHERE regexp_matches(lv, '[0-9]+ ([a-z0-9.-]+ ?)+(ave|dr|rd|blvd|ln|st|av)')) AS address
    FROM c GROUP BY file_name
)
SELECT file_name, semantic_type, match_count FROM m
UNPIVOT (match_count FOR semantic_type IN (Latitude, Longitude, address))
