-- uses: served_features, model_scores
SELECT loan_id, customer_id, snapshot_date, model_version, score
FROM served_features
JOIN model_scores USING (model_version, row_id)
