-- uses: stability_monitor
SELECT * EXCLUDE (feature) FROM stability_monitor WHERE feature = 'max_feature_psi'
