-- uses: run_rows, model_scores
-- Every stored model on every run's test rows, by the rank-sum formula.
WITH ranked AS (
    SELECT run_date, model_version, label,
           rank() OVER (PARTITION BY run_date, model_version ORDER BY score)
               + (count(*) OVER (PARTITION BY run_date, model_version, score) - 1) / 2 AS midrank
    FROM run_rows
    JOIN model_scores USING (row_id)
    WHERE split_name = 'test'
)
SELECT run_date, model_version,
       (sum(midrank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM ranked
GROUP BY run_date, model_version
