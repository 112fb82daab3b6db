-- uses: stream_scoring
SELECT *
FROM stream_scoring
QUALIFY count(loan_id) OVER (PARTITION BY loan_id, snapshot_date) = 1
