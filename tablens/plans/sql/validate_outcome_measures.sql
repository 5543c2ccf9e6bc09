-- Outcome rows with a count that is present but not a number, grouped with their repeats.
WITH flagged AS (
    SELECT *,
           total_cohort_num IS NOT NULL AND NOT coalesce(regexp_full_match(trim(total_cohort_num, ' '),
               '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'), false) AS bad_cohort,
           total_grads_num IS NOT NULL AND NOT coalesce(regexp_full_match(trim(total_grads_num, ' '),
               '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'), false) AS bad_grads
    FROM grad_outcomes
)
SELECT dbn, school_name, cohort, demographic, total_cohort_num, total_grads_num, total_grads_pct, reported_at,
       bad_cohort, bad_grads, count(*) AS row_count
FROM flagged WHERE bad_cohort OR bad_grads
GROUP BY ALL
