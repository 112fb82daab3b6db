-- uses: model_inputs, train_values
WITH capped AS (
    SELECT *, quantile_cont(value, 0.01) OVER (PARTITION BY feature) AS low,
           quantile_cont(value, 0.99) OVER (PARTITION BY feature) AS high
    FROM model_inputs
    LEFT JOIN train_values USING (feature)
), clipped AS (
    SELECT *, CASE WHEN NOT is_numeric THEN value WHEN value < low THEN low WHEN value > high
               THEN high ELSE value END AS kept
    FROM capped
), filled AS (
    SELECT *, median(kept) OVER (PARTITION BY feature) AS middle, coalesce(kept, middle) AS x FROM clipped
)
SELECT feature, is_numeric, min(low) FILTER (is_numeric) AS cap_low, min(high) FILTER (is_numeric) AS cap_high,
       min(middle) AS fill_value, avg(x) FILTER (is_numeric) AS center,
       CASE WHEN NOT is_numeric THEN NULL WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS spread
FROM filled
GROUP BY feature, is_numeric
