-- Profiled extracts that no detector or name rule recognises.
WITH entries AS (
    SELECT DISTINCT unnest(regexp_extract_all(line, '''([^'']*)''', 1)) AS file_name FROM extract_manifest
),
profiled AS (SELECT DISTINCT file_name FROM entries JOIN column_extracts USING (file_name)),
c AS (
    SELECT file_name, regexp_extract(file_name, '^[^.]*\.(.*)\.[^.]*\.[^.]*$', 1) AS column_name, value AS v, lower(value) AS lv
    FROM column_extracts JOIN profiled USING (file_name)
),
m AS (
    SELECT file_name, column_name,
        count(v) AS non_null,
        count(*) FILTER (WHERE regexp_full_match(lv, '1[01][0-9]{3}')) AS zip_code,
        count(*) FILTER (WHERE regexp_full_match(lv, '[\t\n\x0B\f\r ]*(\+?[0-9]{1,3})?[-. (]*[0-9]{3}[-. )]*[0-9]{3}[-. ]*[0-9]{4}( *x[0-9]+)?[\t\n\x0B\f\r ]*')) AS phone_number,
        count(*) FILTER (WHERE regexp_matches(lv, 'school|academy')) AS school_name,
        count(*) FILTER (WHERE regexp_matches(lv, 'avenue|lane|road|boulevard|drive|street|ave|dr|rd|blvd|ln|st')) AS street_name,
        count(*) FILTER (WHERE regexp_full_match(lv, '\(40\.[0-9]+[,\t\n\x0B\f\r ]{1,2}-7[34]\.[0-9]+\)')) AS lat_lon_cord,
        count(*) FILTER (WHERE regexp_matches(lv, 'college|university')) AS college_name,
        count(*) FILTER (WHERE lv IN ('manhattan', 'brooklyn', 'queens', 'bronx', 'staten island')) AS borough,
        count(*) FILTER (WHERE contains(lv, 'park')) AS park_playground,
        count(*) FILTER (WHERE @@website@@) AS website,
        count(*) FILTER (WHERE regexp_matches(lv, 'corp|inc|llc|ltd')) AS business_name,
        count(*) FILTER (WHERE lv IN (@@school_subjects_lower@@)) AS subject_in_school,
        count(*) FILTER (WHERE lv IN (@@neighbourhoods_lower@@)) AS neighbourhood,
        count(*) FILTER (WHERE regexp_matches(lv, 'system|tribunal|agency|library|council|board|commission|president|services|office|department|nyc|administration|authority')) AS city_agency,
        count(*) FILTER (WHERE regexp_matches(lv, 'elementary|kindergarten|middle|nursery|primary|secondary|senior|high|transfer|k-2|k-3|k-8')) AS school_level,
        count(*) FILTER (WHERE regexp_full_match(v, '[A-Z][0-9A-Z]-[-A-Za-z0-9_]+')) AS building_classification,
        count(*) FILTER (WHERE lv IN (@@areas_of_study_lower@@)) AS area_of_study,
        count(*) FILTER (WHERE regexp_full_match(v, '[A-Z]\.?')) AS MiddleInitial,
        count(*) FILTER (WHERE v IN (@@car_makes@@)) AS car_make,
        count(*) FILTER (WHERE v IN (@@location_types@@)) AS location_type,
        count(*) FILTER (WHERE v IN (@@colors@@)) AS color
    FROM c GROUP BY file_name, column_name
),
reported AS (
    SELECT file_name, column_name, 1 AS ord, 'zip_code' AS semantic_type, NULL::VARCHAR AS label, zip_code AS count FROM m WHERE zip_code > 0
    UNION ALL
    SELECT file_name, column_name, 2 AS ord, 'phone_number' AS semantic_type, NULL::VARCHAR AS label, phone_number AS count FROM m WHERE phone_number > 0
    UNION ALL
    SELECT file_name, column_name, 3 AS ord, 'school_name' AS semantic_type, NULL::VARCHAR AS label, school_name AS count FROM m WHERE school_name > 0
    UNION ALL
    SELECT file_name, column_name, 4 AS ord, 'street_name' AS semantic_type, NULL::VARCHAR AS label, street_name AS count FROM m WHERE street_name > 0
    UNION ALL
    SELECT file_name, column_name, 5 AS ord, 'lat_lon_cord' AS semantic_type, NULL::VARCHAR AS label, lat_lon_cord AS count FROM m WHERE lat_lon_cord > 0
    UNION ALL
    SELECT file_name, column_name, 6 AS ord, 'college_name' AS semantic_type, NULL::VARCHAR AS label, college_name AS count FROM m WHERE college_name > 0
    UNION ALL
    SELECT file_name, column_name, 7 AS ord, 'borough' AS semantic_type, NULL::VARCHAR AS label, borough AS count FROM m WHERE borough > 0
    UNION ALL
    SELECT file_name, column_name, 8 AS ord, 'park_playground' AS semantic_type, NULL::VARCHAR AS label, park_playground AS count FROM m WHERE park_playground > 0
    UNION ALL
    SELECT file_name, column_name, 9 AS ord, 'website' AS semantic_type, NULL::VARCHAR AS label, website AS count FROM m WHERE website > 0
    UNION ALL
    SELECT file_name, column_name, 10 AS ord, 'business_name' AS semantic_type, NULL::VARCHAR AS label, business_name AS count FROM m WHERE business_name > 0
    UNION ALL
    SELECT file_name, column_name, 11 AS ord, 'subject_in_school' AS semantic_type, NULL::VARCHAR AS label, subject_in_school AS count FROM m WHERE subject_in_school > 0
    UNION ALL
    SELECT file_name, column_name, 12 AS ord, 'neighbourhood' AS semantic_type, NULL::VARCHAR AS label, neighbourhood AS count FROM m WHERE neighbourhood > 0
    UNION ALL
    SELECT file_name, column_name, 13 AS ord, 'city_agency' AS semantic_type, NULL::VARCHAR AS label, city_agency AS count FROM m WHERE city_agency > 0
    UNION ALL
    SELECT file_name, column_name, 14 AS ord, 'school_level' AS semantic_type, NULL::VARCHAR AS label, school_level AS count FROM m WHERE school_level > 0
    UNION ALL
    SELECT file_name, column_name, 15 AS ord, 'building_classification' AS semantic_type, NULL::VARCHAR AS label, building_classification AS count FROM m WHERE building_classification > 0
    UNION ALL
    SELECT file_name, column_name, 16 AS ord, 'area_of_study' AS semantic_type, NULL::VARCHAR AS label, area_of_study AS count FROM m WHERE area_of_study > 0
    UNION ALL
    SELECT file_name, column_name, 17 AS ord, 'MiddleInitial' AS semantic_type, NULL::VARCHAR AS label, MiddleInitial AS count FROM m WHERE MiddleInitial > 0
    UNION ALL
    SELECT file_name, column_name, 18 AS ord, 'car_make' AS semantic_type, NULL::VARCHAR AS label, car_make AS count FROM m WHERE car_make > 0
    UNION ALL
    SELECT file_name, column_name, 19 AS ord, 'location_type' AS semantic_type, NULL::VARCHAR AS label, location_type AS count FROM m WHERE location_type > 0
    UNION ALL
    SELECT file_name, column_name, 20 AS ord, 'color' AS semantic_type, NULL::VARCHAR AS label, color AS count FROM m WHERE color > 0
    UNION ALL
    SELECT file_name, column_name, 21, 'person_name', NULL, non_null FROM m
    WHERE list_contains(string_split(lower(column_name), '_'), 'name')
      AND (list_contains(string_split(lower(column_name), '_'), 'first') OR list_contains(string_split(lower(column_name), '_'), 'last'))
    UNION ALL
    SELECT file_name, column_name, 22, 'vehicle_body_type', NULL, non_null FROM m
    WHERE list_contains(string_split(lower(column_name), '_'), 'vehicle') AND list_contains(string_split(lower(column_name), '_'), 'body')
      AND list_contains(string_split(lower(column_name), '_'), 'type')
    UNION ALL
    SELECT file_name, column_name, 23, 'vehicle_type_code', NULL, non_null FROM m
    WHERE list_contains(string_split(lower(column_name), '_'), 'vehicle') AND list_contains(string_split(lower(column_name), '_'), 'type')
      AND list_contains(string_split(lower(column_name), '_'), 'code')
),
typed AS (
    SELECT file_name, column_name, ord, semantic_type, label, count FROM reported
    UNION ALL
    SELECT file_name, column_name, 24, 'other', column_name, non_null FROM m
    WHERE NOT EXISTS (SELECT 1 FROM reported r WHERE r.file_name IS NOT DISTINCT FROM m.file_name AND r.column_name IS NOT DISTINCT FROM m.column_name)
),
profile AS (
    SELECT file_name, column_name, CAST(row_number() OVER (PARTITION BY file_name, column_name ORDER BY ord) AS INTEGER) AS type_order,
           semantic_type, label, count
    FROM typed
)
SELECT file_name, label, count FROM profile WHERE semantic_type = 'other'
