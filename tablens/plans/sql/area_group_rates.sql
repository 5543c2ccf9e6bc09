-- Graduation rate per postcode and demographic.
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
           max(CASE WHEN demographic = 'Asian' THEN grad_per END) AS Asian_per,
           max(CASE WHEN demographic = 'White' THEN grad_per END) AS White_per,
           max(CASE WHEN demographic = 'Black' THEN grad_per END) AS Black_per,
           max(CASE WHEN demographic = 'Hispanic' THEN grad_per END) AS Hispanic_per
    FROM rates GROUP BY postcode
),
b AS (
    -- Half-up rounding of the shortest decimal text of the difference.
    SELECT postcode,
           CAST(round(CAST(CAST(abs(Asian_per - White_per) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) AS A_W,
           CAST(round(CAST(CAST(abs(Asian_per - Black_per) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) AS A_B,
           CAST(round(CAST(CAST(abs(Asian_per - Hispanic_per) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) AS A_H,
           CAST(round(CAST(CAST(abs(White_per - Black_per) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) AS W_B,
           CAST(round(CAST(CAST(abs(White_per - Hispanic_per) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) AS W_H,
           CAST(round(CAST(CAST(abs(Black_per - Hispanic_per) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) AS B_H
    FROM a
),
c AS (
    SELECT postcode, g AS g_per,
           CASE WHEN A_W = g THEN 'A_W' WHEN A_B = g THEN 'A_B' WHEN A_H = g THEN 'A_H'
                WHEN W_B = g THEN 'W_B' WHEN W_H = g THEN 'W_H' WHEN B_H = g THEN 'B_H' END AS grp
    FROM (SELECT *, greatest(A_W, A_B, A_H, W_B, W_H, B_H) AS g FROM b)
)
SELECT * FROM rates
