-- Distinct service requests per boundary postcode.
WITH dummy AS (SELECT 1),
features AS (
    SELECT feature_no,
           CASE WHEN regexp_full_match(trim(json_extract_string(feature, '$.id')), '[0-9]+') THEN TRY_CAST(trim(json_extract_string(feature, '$.id')) AS INTEGER) END AS postcode,
           json_extract_string(feature, '$.geometry.type') AS geometry_type,
           json_extract_string(feature, '$.properties.borough') AS borough,
           CASE WHEN json_extract_string(feature, '$.geometry.type') = 'Polygon'
                THEN [CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][])]
                WHEN json_extract_string(feature, '$.geometry.type') = 'MultiPolygon'
                THEN CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][][]) END AS polygons
    FROM zip_boundaries
    WHERE json_valid(feature) AND json_extract_string(feature, '$.geometry.type') IN ('Polygon', 'MultiPolygon')
)
, r AS (
    SELECT CAST(left(trim(incident_zip), 5) AS INTEGER) AS postcode, count(DISTINCT unique_key) AS n
    FROM service_requests WHERE regexp_full_match(left(trim(incident_zip), 5), '[0-9]{5}') GROUP BY 1
)
SELECT f.feature_no, f.postcode, coalesce(r.n, 0) AS n_requests FROM features f LEFT JOIN r ON r.postcode = f.postcode
