-- uses: silver_loans
SELECT mob, count(*) AS row_count, count(*) FILTER (dpd >= 30) AS bad_rows, bad_rows / row_count AS bad_rate
FROM silver_loans
WHERE loan_start_date < DATE '2024-01-01'
GROUP BY mob
