-- uses: contributions, model_scores
WITH totals AS (
    SELECT model_version, row_id, snapshot_date, any_value(base_value) AS base, sum(contribution) AS total
    FROM contributions
    WHERE model_version IN (SELECT arg_max(model_version, train_date) FROM model_bank GROUP BY model_type)
    GROUP BY ALL
)
SELECT model_version, snapshot_date, count(*) AS n, any_value(base) AS base_value, avg(margin) AS mean_margin,
       avg(total) AS mean_total, max(abs(base + total - margin)) AS max_abs_error, max_abs_error < 1e-6 AS passed
FROM totals
JOIN model_scores USING (model_version, row_id)
GROUP BY model_version, snapshot_date
