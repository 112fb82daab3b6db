-- uses: psi_totals, coverage_shift, feature_drift
WITH measures AS (
    SELECT snapshot_date, model_version, 'psi' AS metric, feature, psi AS metric_value, status FROM psi_totals
    UNION ALL
    SELECT snapshot_date, model_version, 'share', 'no_clickstream', current_share, status FROM coverage_shift
)
FROM measures
UNION ALL
SELECT snapshot_date, model_version, 'summary', 'max_feature_psi',
       max(metric_value) FILTER (feature NOT IN ('model_score', 'no_clickstream')),
       CASE WHEN bool_or(status = 'act') THEN 'act' WHEN bool_or(status = 'watch') THEN 'watch' ELSE 'ok' END
FROM measures
GROUP BY snapshot_date, model_version
UNION ALL
SELECT snapshot_date, model_version, 'summary', 'n_features_' || level, count(*) FILTER (status = level), 'n/a'
FROM feature_drift, unnest(['watch', 'act']) AS levels(level)
GROUP BY snapshot_date, model_version, level
