-- uses: silver_loans
SELECT loan_id, customer_id, coalesce(dpd >= 30, false)::INT AS label, '30dpd_' || mob || 'mob' AS label_def,
       snapshot_date
FROM silver_loans
WHERE mob = CASE WHEN snapshot_date BETWEEN DATE '2023-07-01' AND DATE '2023-12-01' THEN 10 ELSE 6 END
