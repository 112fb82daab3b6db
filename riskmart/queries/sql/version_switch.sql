-- uses: performance_monitor, coverage_shift
WITH points AS (
    SELECT 'performance' AS timeline, cohort_month AS day, scoring_model_version AS version FROM performance_monitor
    UNION ALL
    SELECT 'stability', snapshot_date, model_version FROM coverage_shift
), changes AS (
    SELECT timeline, lag(day) OVER in_order AS date_before, lag(version) OVER in_order AS version_before,
           day AS date_after, version AS version_after
    FROM points
    WINDOW in_order AS (PARTITION BY timeline ORDER BY day)
    QUALIFY version_before <> version_after
)
SELECT *, date_before + to_hours(12 * (date_after - date_before)) AS midpoint
FROM changes
QUALIFY date_after = min(date_after) OVER (PARTITION BY timeline)
