-- uses: psi_terms
SELECT snapshot_date, model_version, feature, sum(baseline_rows)::BIGINT AS baseline_rows,
       sum(current_rows)::BIGINT AS current_rows,
       sum(psi_term) AS psi, CASE WHEN psi < 0.10 THEN 'ok' WHEN psi <= 0.25 THEN 'watch' ELSE 'act' END AS status
FROM psi_terms
GROUP BY snapshot_date, model_version, feature
