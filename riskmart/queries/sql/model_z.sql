-- uses: input_values
-- Every feature row's inputs after every stored model's preprocessing.
SELECT model_version, row_id, feature, is_numeric, coefficient, value,
       CASE WHEN NOT is_numeric THEN value
            WHEN value IS NULL THEN (fill_value - center) / spread
            ELSE (least(greatest(value, cap_low), cap_high) - center) / spread END AS z
FROM input_values
JOIN (SELECT model_version, unnest(inputs, recursive := true) FROM model_bank) USING (feature)
