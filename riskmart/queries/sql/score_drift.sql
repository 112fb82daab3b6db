-- uses: psi_totals
SELECT * EXCLUDE (feature) FROM psi_totals WHERE feature = 'model_score'
