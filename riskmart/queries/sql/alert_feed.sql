-- uses: stability_alerts, performance_alerts
SELECT snapshot_date, 'stability' AS alert_kind, 'act' AS status, model_version, score_psi, current_share,
       baseline_share, top_features, reason
FROM stability_alerts
UNION ALL BY NAME
SELECT snapshot_date, 'performance' AS alert_kind, status, cohort_month, auc, previous_auc, mom_drop_pct, reason
FROM performance_alerts
