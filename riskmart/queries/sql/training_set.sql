-- uses: last_run_rows, numbered_features
SELECT split_name, label, f.* EXCLUDE (row_id, customer_id)
FROM last_run_rows
JOIN numbered_features f USING (row_id)
