-- uses: last_run_rows, model_scores
WITH ranked AS (
    SELECT model_version, snapshot_date AS cohort_month, score, label,
           (rank() OVER falling + count(*) OVER falling) / 2 AS midrank,
           sum(label) OVER falling / nullif(sum(label) OVER cohort, 0)
               - sum(1 - label) OVER falling / nullif(sum(1 - label) OVER cohort, 0) AS lead
    FROM last_run_rows
    JOIN model_scores USING (row_id)
    JOIN (SELECT model_version, train_date FROM model_bank) USING (model_version)
    WHERE snapshot_date > train_date - INTERVAL 6 MONTH
    WINDOW cohort AS (PARTITION BY model_version, snapshot_date), falling AS (cohort ORDER BY score DESC)
)
SELECT model_version, cohort_month, count(*) AS n, avg(label) AS bad_rate, avg(score) AS mean_score,
       1 - (sum(midrank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc,
       max(lead) AS ks
FROM ranked
GROUP BY model_version, cohort_month
