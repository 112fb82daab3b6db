-- uses: gold_label_store
SELECT loan_id, s.snapshot_date AS scored_month, l.snapshot_date AS label_month, model_version, score, label
FROM issued_scores s
JOIN gold_label_store l USING (loan_id)
