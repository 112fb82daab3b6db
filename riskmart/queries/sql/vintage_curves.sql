-- uses: silver_loans
SELECT date_trunc('month', loan_start_date)::DATE AS cohort_month, mob,
       count(*) AS row_count, count(*) FILTER (dpd >= 30) AS bad_rows, bad_rows / row_count AS bad_rate
FROM silver_loans
WHERE loan_start_date IS NOT NULL
GROUP BY cohort_month, mob
