-- Requests within each boundary: a point on an edge counts, and else an odd number of edges lies to its right.
WITH features AS (
    SELECT feature_no, CAST(feature AS JSON) AS f FROM zip_boundaries WHERE json_valid(feature)
),
shapes AS (
    SELECT feature_no, try_cast(f->>'$.id' AS INTEGER) AS postcode,
           CASE f->>'$.geometry.type'
               WHEN 'Polygon' THEN [CAST(f->'$.geometry.coordinates' AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN CAST(f->'$.geometry.coordinates' AS DOUBLE[][][][]) END AS polygons
    FROM features WHERE f->>'$.geometry.type' IN ('Polygon', 'MultiPolygon')
),
polys AS (SELECT feature_no, unnest(polygons) AS rings, generate_subscripts(polygons, 1) AS p FROM shapes),
edges AS (
    SELECT feature_no, p, r, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
    FROM (SELECT feature_no, p, unnest(rings) AS ring, generate_subscripts(rings, 1) AS r FROM polys)
    CROSS JOIN LATERAL (SELECT unnest(range(1, len(ring))) AS i)
),
points AS (
    SELECT DISTINCT unique_key, try_cast(longitude AS DOUBLE) AS x, try_cast(latitude AS DOUBLE) AS y,
           CASE WHEN regexp_full_match(left(trim(incident_zip), 5), '[0-9]{5}')
                THEN CAST(left(trim(incident_zip), 5) AS INTEGER) END AS stated
    FROM service_requests WHERE isfinite(try_cast(longitude AS DOUBLE)) AND isfinite(try_cast(latitude AS DOUBLE))
),
crossings AS (
    SELECT unique_key, stated, feature_no, p, r,
           bool_or((x2 - x1) * (y - y1) = (x - x1) * (y2 - y1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                   AND y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_ring,
           count_if((y1 > y) <> (y2 > y) AND x < (x2 - x1) * (y - y1) / nullif(y2 - y1, 0) + x1) % 2 = 1 AS inside
    FROM points CROSS JOIN edges GROUP BY ALL
),
held AS (
    SELECT DISTINCT feature_no, unique_key, stated FROM (
        SELECT feature_no, unique_key, stated FROM crossings GROUP BY feature_no, unique_key, stated, p
        HAVING bool_or(on_ring) OR (bool_or(inside AND r = 1) AND NOT bool_or(inside AND r > 1))
    )
)
SELECT feature_no, postcode, count(unique_key) AS n_requests, count_if(coalesce(stated = postcode, false)) AS n_same_postcode,
       count_if(unique_key IS NOT NULL AND stated IS NULL) AS n_without_postcode
FROM shapes LEFT JOIN held USING (feature_no) GROUP BY ALL
