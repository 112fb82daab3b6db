-- uses: psi_totals
SELECT * EXCLUDE (baseline_rows, current_rows) FROM psi_totals WHERE feature <> 'model_score'
