-- uses: performance_monitor
SELECT scoring_model_version AS model_version, (row_number() OVER (ORDER BY min(cohort_month)))::INT AS champion_no,
       min(cohort_month) AS first_cohort, max(cohort_month) AS last_cohort, count(*) AS cohorts,
       first_cohort + to_hours(12 * (last_cohort - first_cohort)) AS midpoint
FROM performance_monitor
GROUP BY scoring_model_version
