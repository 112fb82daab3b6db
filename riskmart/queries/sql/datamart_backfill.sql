-- uses: bronze_loans, bronze_attributes, bronze_financials, bronze_clickstream, silver_loans, silver_attributes
-- uses: silver_financials, silver_clickstream, gold_label_store, gold_feature_store, period_months
WITH stored AS (
    SELECT 'bronze_loans' AS table_name, snapshot_date, customer_id FROM bronze_loans
    UNION ALL SELECT 'bronze_attributes', snapshot_date, customer_id FROM bronze_attributes
    UNION ALL SELECT 'bronze_financials', snapshot_date, customer_id FROM bronze_financials
    UNION ALL SELECT 'bronze_clickstream', snapshot_date, customer_id FROM bronze_clickstream
    UNION ALL SELECT 'silver_loans', snapshot_date, customer_id FROM silver_loans
    UNION ALL SELECT 'silver_attributes', snapshot_date, customer_id FROM silver_attributes
    UNION ALL SELECT 'silver_financials', snapshot_date, customer_id FROM silver_financials
    UNION ALL SELECT 'silver_clickstream', snapshot_date, customer_id FROM silver_clickstream
    UNION ALL SELECT 'gold_label_store', snapshot_date, customer_id FROM gold_label_store
    UNION ALL SELECT 'gold_feature_store', snapshot_date, customer_id FROM gold_feature_store
), names AS (
    SELECT layer || '_' || subject AS table_name
    FROM unnest(['bronze', 'silver']) AS l(layer),
        unnest(['loans', 'attributes', 'financials', 'clickstream']) AS s(subject)
    UNION ALL VALUES ('gold_label_store'), ('gold_feature_store')
)
SELECT table_name, snapshot_date, count(stored.table_name) AS row_count, count(DISTINCT customer_id) AS customers
FROM (SELECT * FROM period_months, names)
LEFT JOIN stored USING (table_name, snapshot_date)
GROUP BY table_name, snapshot_date
