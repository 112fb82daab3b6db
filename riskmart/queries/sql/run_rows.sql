-- uses: numbered_features, gold_label_store, period_months
-- The training set of every scheduled or stored run.
SELECT run_date, f.row_id, f.loan_id, f.snapshot_date, f.has_clickstream_history, l.label,
       CASE date_diff('month', f.snapshot_date, run_date) WHEN 6 THEN 'test' WHEN 7
           THEN 'val' ELSE 'train' END AS split_name
FROM numbered_features f
JOIN gold_label_store l USING (loan_id)
JOIN (SELECT snapshot_date AS run_date FROM period_months UNION SELECT train_date FROM model_bank)
  ON l.snapshot_date <= run_date AND date_diff('month', f.snapshot_date, run_date) >= 6
