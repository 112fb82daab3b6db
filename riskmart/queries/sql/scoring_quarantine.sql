-- uses: served_features
SELECT loan_id, customer_id, snapshot_date,
       CASE WHEN loan_id IS NULL THEN 'missing loan_id' ELSE 'repeated loan_id' END AS problem
FROM served_features
QUALIFY count(loan_id) OVER (PARTITION BY loan_id, snapshot_date) <> 1
