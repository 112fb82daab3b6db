-- uses: train_values, model_inputs
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
                  + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS midrank
    FROM train_values
    WHERE value IS NOT NULL
)
SELECT feature, count(label) AS n, count(*) FILTER (label = 1) AS bads,
       (sum(midrank * label) - bads * (bads + 1) / 2) / nullif(bads * (n - bads), 0) AS auc, 2 * auc - 1 AS gini
FROM model_inputs
LEFT JOIN ranked USING (feature)
GROUP BY feature
