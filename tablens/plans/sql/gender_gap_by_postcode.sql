-- Graduation-rate gap between female and male students per postcode.
WITH readable AS (
    SELECT dbn, demographic,
           CASE WHEN regexp_full_match(trim(total_cohort_num, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(total_cohort_num, ' ') AS DOUBLE) END AS den,
           CASE WHEN regexp_full_match(trim(total_grads_num, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(total_grads_num, ' ') AS DOUBLE) END AS num
    FROM grad_outcomes
),
totals AS (
    SELECT dbn, demographic, sum(den) AS total_cohort, sum(num) AS total_grad
    FROM readable GROUP BY dbn, demographic
),
joined AS (
    SELECT l.postcode, t.dbn, t.demographic, t.total_cohort, t.total_grad
    FROM totals t JOIN school_locations l ON l.dbn = t.dbn
    WHERE l.postcode IS NOT NULL AND t.total_cohort IS NOT NULL AND t.total_grad IS NOT NULL
),
rates AS (
    SELECT postcode, demographic, sum(total_cohort) AS total_cohort, sum(total_grad) AS total_grad,
           CASE WHEN sum(total_cohort) <> 0 THEN sum(total_grad) / sum(total_cohort) END AS grad_per
    FROM joined GROUP BY postcode, demographic
),
a AS (
    SELECT postcode,
           max(CASE WHEN demographic = 'Female' THEN grad_per END) AS f,
           max(CASE WHEN demographic = 'Male' THEN grad_per END) AS m
    FROM rates GROUP BY postcode
)
SELECT postcode, g AS g_per, CASE WHEN g IS NOT NULL THEN 'F_M' END AS grp
FROM (SELECT postcode, CAST(round(CAST(CAST(abs(f - m) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) AS g FROM a)
