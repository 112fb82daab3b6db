-- uses: graded_segments
SELECT snapshot_date, cohort_month, auc, previous_auc, mom_drop_pct, status,
       coalesce(mom_drop_pct > 0.05, false) AS auc_fell, status = 'act' AS status_act,
       concat_ws('; ', CASE WHEN auc_fell
           THEN printf('AUC is %.1f%% below the previous cohort', 100 * mom_drop_pct) END,
                 CASE WHEN status_act THEN printf('AUC falls short of what %s promised', scoring_model_version) END)
                     AS reason
FROM graded_segments
WHERE occupation IS NULL AND alert
