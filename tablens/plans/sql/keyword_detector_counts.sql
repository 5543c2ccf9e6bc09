-- Per extract, cells whose lower-cased text contains a keyword of each keyword detector.
WITH c AS (SELECT file_name, lower(value) AS lv FROM column_extracts),
m AS (
    SELECT file_name,
        count(*) FILTER (WHERE regexp_matches(lv, 'school|academy')) AS school_name,
        count(*) FILTER (WHERE regexp_matches(lv, 'avenue|lane|road|boulevard|drive|street|ave|dr|rd|blvd|ln|st')) AS street_name,
        count(*) FILTER (WHERE regexp_matches(lv, 'college|university')) AS college_name,
        count(*) FILTER (WHERE contains(lv, 'park')) AS park_playground,
        count(*) FILTER (WHERE regexp_matches(lv, 'corp|inc|llc|ltd')) AS business_name,
        count(*) FILTER (WHERE regexp_matches(lv, 'system|tribunal|agency|library|council|board|commission|president|services|office|department|nyc|administration|authority')) AS city_agency,
        count(*) FILTER (WHERE regexp_matches(lv, 'elementary|kindergarten|middle|nursery|primary|secondary|senior|high|transfer|k-2|k-3|k-8')) AS school_level
    FROM c GROUP BY file_name
)
SELECT file_name, semantic_type, match_count FROM m
UNPIVOT (match_count FOR semantic_type IN (school_name, street_name, college_name, park_playground, business_name, city_agency, school_level))
