-- uses: silver_loans, silver_attributes, lenient_financials, clickstream_lookback
SELECT loan_id, customer_id, snapshot_date, a.* EXCLUDE (customer_id, snapshot_date),
       f.* EXCLUDE (customer_id, snapshot_date),
       COLUMNS('^fe_'),
       coalesce(c.clickstream_months_used, 0) AS clickstream_months_used,
       c.clickstream_months_used IS NOT NULL AS has_clickstream_history
FROM silver_loans
JOIN silver_attributes a USING (customer_id, snapshot_date)
JOIN lenient_financials f USING (customer_id, snapshot_date)
LEFT JOIN (SELECT * RENAME (target_month AS snapshot_date) FROM clickstream_lookback) c
    USING (customer_id, snapshot_date)
WHERE mob = 0
