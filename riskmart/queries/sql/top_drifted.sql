-- uses: feature_drift
SELECT d.snapshot_date,
       (row_number() OVER (PARTITION BY d.snapshot_date ORDER BY round(d.psi, 12) DESC, d.feature))::INT AS drift_rank,
       d.model_version, d.feature, d.psi, d.status, earlier.psi AS previous_psi
FROM feature_drift d
LEFT JOIN feature_drift earlier ON earlier.feature = d.feature
    AND earlier.snapshot_date = d.snapshot_date - INTERVAL 1 MONTH
QUALIFY drift_rank <= 5
