-- uses: run_rows
SELECT * FROM run_rows WHERE run_date = DATE '2024-12-01'
