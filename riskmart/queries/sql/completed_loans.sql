-- uses: gold_label_store, silver_loans
SELECT loan_id, customer_id, loan_start_date, snapshot_date, overdue_amt, dpd,
       coalesce(dpd >= 30, false)::INT AS dpd_flag,
       (SELECT max(label) FROM gold_label_store g WHERE g.loan_id = l.loan_id) AS early_label
FROM silver_loans l
WHERE installment_num = 10 AND loan_start_date < DATE '2024-01-01'
