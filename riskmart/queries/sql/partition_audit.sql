-- uses: datamart_backfill
SELECT audited AS table_name, snapshot_date, row_count, row_count > 0 AS has_rows,
       bool_and(row_count > 0) OVER (PARTITION BY snapshot_date) AS month_complete
FROM datamart_backfill
JOIN (
    VALUES ('bronze_loans', 'loan_daily'), ('bronze_attributes', 'customer_attributes'),
           ('bronze_financials', 'customer_financials'), ('bronze_clickstream', 'clickstream'),
           ('gold_label_store', 'gold_label_store'), ('gold_feature_store', 'gold_feature_store')
) AS names(table_name, audited) USING (table_name)
