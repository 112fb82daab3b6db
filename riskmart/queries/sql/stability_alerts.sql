-- uses: feature_drift, coverage_shift, score_drift, stability_monitor
WITH acute AS (
    SELECT snapshot_date, count(*)::INT AS inputs, list(feature ORDER BY psi DESC, feature)[:5] AS names,
           list(psi ORDER BY psi DESC)[:5] AS indexes
    FROM feature_drift
    WHERE status = 'act'
    GROUP BY snapshot_date
)
SELECT snapshot_date, c.model_version, s.psi AS score_psi, current_share, baseline_share,
       coalesce(inputs, 0) AS act_inputs,
       coalesce(names, []) AS top_features, coalesce(indexes, []) AS top_psi,
       coalesce(s.status = 'act', false) AS score_act, c.status = 'act' AS coverage_act,
       concat_ws('; ', printf('inputs drifted: %d beyond an index of 0.25', inputs),
                 CASE WHEN score_act THEN printf('score drifted: index %.3f', s.psi) END,
                 CASE WHEN coverage_act THEN 'far more loans lack clickstream history than in training' END) AS reason
FROM coverage_shift c
LEFT JOIN score_drift s USING (snapshot_date)
LEFT JOIN acute USING (snapshot_date)
WHERE snapshot_date IN (SELECT snapshot_date FROM stability_monitor WHERE feature = 'max_feature_psi'
    AND status = 'act')
