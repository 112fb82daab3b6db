-- uses: psi_terms
SELECT * EXCLUDE (model_version) FROM psi_terms WHERE feature <> 'model_score'
