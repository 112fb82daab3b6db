-- uses: scored_outcomes
SELECT loan_id, label_month AS snapshot_date, scored_month AS cohort_month, model_version, score, label
FROM scored_outcomes
WHERE date_diff('month', scored_month, label_month) = 6
