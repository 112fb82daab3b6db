-- uses: run_rows, input_values, model_inputs
WITH pooled AS (
    SELECT run_date, feature, value
    FROM run_rows
    JOIN input_values USING (row_id)
    JOIN model_inputs USING (feature)
    WHERE is_numeric AND run_date BETWEEN DATE '2023-09-01' AND DATE '2024-12-01'
), caps AS (
    SELECT run_date, feature, quantile_cont(value, 0.01) AS cap_low, quantile_cont(value, 0.99) AS cap_high
    FROM pooled GROUP BY run_date, feature
), clipped AS (
    SELECT *, CASE WHEN value < cap_low THEN cap_low WHEN value > cap_high THEN cap_high ELSE value END AS kept
    FROM pooled JOIN caps USING (run_date, feature)
), medians AS (
    SELECT run_date, feature, median(kept) AS fill_value FROM clipped GROUP BY run_date, feature
)
SELECT run_date, feature, count(*) AS n, count(*) - count(value) AS null_rows, cap_low, cap_high, fill_value,
       avg(coalesce(kept, fill_value)) AS center,
       CASE WHEN min(kept) = max(kept) THEN 1 ELSE stddev_pop(coalesce(kept, fill_value)) END AS spread
FROM clipped
JOIN medians USING (run_date, feature)
GROUP BY run_date, feature, cap_low, cap_high, fill_value
