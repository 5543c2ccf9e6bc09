-- Boundary polygons in World Mercator metres.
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
SELECT feature_no, postcode,
       list_transform(polygons, lambda p: list_transform(p, lambda r: list_transform(r, lambda pt: [
           6378137.0 * radians(pt[1]),
           6378137.0 * (ln(tan(pi() / 4 + radians(pt[2]) / 2))
                        - 0.0818191908426215 * atanh(0.0818191908426215 * sin(radians(pt[2]))))
       ]))) AS polygons
FROM features
