-- uses: last_run_rows, input_values
SELECT feature, value, label
FROM last_run_rows
JOIN input_values USING (row_id)
WHERE split_name = 'train'
