-- uses: silver_loans, silver_clickstream
SELECT table_name, scan_kind, snapshot_date, count(*) AS row_count, count(DISTINCT customer_id) AS customers
FROM (
    SELECT 'silver_loans' AS table_name, snapshot_date, customer_id FROM silver_loans
    UNION ALL SELECT 'silver_clickstream', snapshot_date, customer_id FROM silver_clickstream
)
JOIN (
    VALUES ('month', DATE '2024-10-01', DATE '2024-10-01'), ('all', DATE '0001-01-01', DATE '9999-12-01'),
           ('asof', DATE '0001-01-01', DATE '2024-10-01'), ('lookback', DATE '2024-07-01', DATE '2024-09-01')
) AS scans(scan_kind, first_month, last_month) ON snapshot_date BETWEEN first_month AND last_month
GROUP BY table_name, scan_kind, snapshot_date
