-- Closure-rate disparity between boroughs per five-digit zip code of service requests.
WITH rows AS (
    SELECT DISTINCT unique_key, incident_zip AS area, upper(trim(borough)) AS grp,
           CASE WHEN lower(trim(status)) = 'closed' THEN 1.0 ELSE 0.0 END AS num
    FROM service_requests WHERE regexp_full_match(incident_zip, '[0-9]{5}')
),
rates AS (
    SELECT area, grp, sum(num) / count(*) AS rate FROM rows
    WHERE grp IN ('MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'STATEN ISLAND') GROUP BY area, grp
),
a AS (
    SELECT area,
           max(CASE WHEN grp = 'MANHATTAN' THEN rate END) AS m,
           max(CASE WHEN grp = 'BROOKLYN' THEN rate END) AS k,
           max(CASE WHEN grp = 'QUEENS' THEN rate END) AS q,
           max(CASE WHEN grp = 'BRONX' THEN rate END) AS x,
           max(CASE WHEN grp = 'STATEN ISLAND' THEN rate END) AS s
    FROM rates GROUP BY area
),
pairs AS (
    SELECT area, p.name, p.ord,
           CAST(round(CAST(CAST(abs(p.a - p.b) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) AS gap
    FROM a, LATERAL (VALUES (1, 'M_K', m, k), (2, 'M_Q', m, q), (3, 'M_X', m, x), (4, 'M_S', m, s),
                            (5, 'K_Q', k, q), (6, 'K_X', k, x), (7, 'K_S', k, s), (8, 'Q_X', q, x),
                            (9, 'Q_S', q, s), (10, 'X_S', x, s)) p(ord, name, a, b)
),
best AS (SELECT area, max(gap) AS g_per FROM pairs GROUP BY area)
SELECT b.area, b.g_per,
       (SELECT p.name FROM pairs p WHERE p.area = b.area AND p.gap = b.g_per ORDER BY p.ord LIMIT 1) AS grp
FROM best b
