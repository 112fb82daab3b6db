-- uses: run_rows, champion_terms
-- Each champion's training set.
SELECT model_version, row_id, has_clickstream_history
FROM run_rows
JOIN (SELECT DISTINCT model_version, train_date FROM champion_terms) ON run_date = train_date
