-- uses: silver_attributes, silver_financials
SELECT * EXCLUDE (customer_name, ssn)
FROM silver_attributes
JOIN silver_financials USING (customer_id, snapshot_date)
