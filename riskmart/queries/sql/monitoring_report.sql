-- uses: stability_monitor, score_drift, performance_monitor, promotion_log_upsert, model_choice_summary
WITH drift AS (
    SELECT snapshot_date AS run_date, m.model_version AS baseline_version, psi AS score_psi,
           m.status AS stability_status
    FROM stability_monitor m
    LEFT JOIN score_drift USING (snapshot_date)
    WHERE feature = 'max_feature_psi'
)
FROM drift
FULL JOIN (SELECT snapshot_date AS run_date, cohort_month, scoring_model_version, auc, ks FROM performance_monitor)
    USING (run_date)
FULL JOIN (SELECT run_date, challenger_test_auc, champion_test_auc, promoted FROM promotion_log_upsert) USING (run_date)
FULL JOIN (SELECT run_date, model_type, boosted_lead FROM model_choice_summary) USING (run_date)
