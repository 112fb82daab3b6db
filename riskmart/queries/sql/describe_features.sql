-- uses: model_inputs, train_values
SELECT feature, count(value) AS n, avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
       quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99, max(value) AS max_value
FROM model_inputs
LEFT JOIN train_values USING (feature)
WHERE is_numeric
GROUP BY feature
