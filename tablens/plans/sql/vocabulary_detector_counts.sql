-- Per extract, cells equal to an entry of each vocabulary detector (default lists).
WITH c AS (SELECT file_name, value AS v, lower(value) AS lv FROM column_extracts),
m AS (
    SELECT file_name,
        count(*) FILTER (WHERE lv IN ('manhattan', 'brooklyn', 'queens', 'bronx', 'staten island')) AS borough,
        count(*) FILTER (WHERE lv IN (@@school_subjects_lower@@)) AS subject_in_school,
        count(*) FILTER (WHERE lv IN (@@neighbourhoods_lower@@)) AS neighbourhood,
        count(*) FILTER (WHERE lv IN (@@areas_of_study_lower@@)) AS area_of_study,
        count(*) FILTER (WHERE v IN (@@car_makes@@)) AS car_make,
        count(*) FILTER (WHERE v IN (@@location_types@@)) AS location_type,
        count(*) FILTER (WHERE v IN (@@colors@@)) AS color
    FROM c GROUP BY file_name
)
SELECT file_name, semantic_type, match_count FROM m
UNPIVOT (match_count FOR semantic_type IN (borough, subject_in_school, neighbourhood, area_of_study, car_make, location_type, color))
