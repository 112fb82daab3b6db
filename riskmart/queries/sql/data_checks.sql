-- uses: silver_loans, silver_attributes, silver_financials, silver_clickstream, gold_label_store, gold_feature_store
WITH keyed AS (
    SELECT 'silver_loans' AS table_name, loan_id || snapshot_date AS key, to_json(t) AS content FROM silver_loans t
    UNION ALL SELECT 'issued_scores', loan_id || snapshot_date, to_json(t) FROM issued_scores t
    UNION ALL SELECT 'silver_attributes', customer_id || snapshot_date, to_json(t) FROM silver_attributes t
    UNION ALL SELECT 'silver_financials', customer_id || snapshot_date, to_json(t) FROM silver_financials t
    UNION ALL SELECT 'silver_clickstream', customer_id || snapshot_date, to_json(t) FROM silver_clickstream t
    UNION ALL SELECT 'gold_label_store', loan_id, to_json(t) FROM gold_label_store t
    UNION ALL SELECT 'gold_feature_store', loan_id, to_json(t) FROM gold_feature_store t
), keys AS (
    SELECT table_name, key, count(*) AS copies, count(DISTINCT content) AS variants FROM keyed GROUP BY table_name, key
), rules AS (
    FROM unnest(['silver_loans', 'issued_scores', 'silver_attributes', 'silver_financials', 'silver_clickstream',
                 'gold_label_store', 'gold_feature_store']) AS t(table_name),
         unnest(['key_filled', 'key_unique', 'key_consistent']) AS r(rule_name)
)
SELECT table_name, rule_name, coalesce(sum(copies), 0)::BIGINT AS checked_rows,
       coalesce(CASE rule_name
                    WHEN 'key_filled' THEN sum(copies) FILTER (key IS NULL)
                    WHEN 'key_unique' THEN sum(copies) FILTER (key IS NOT NULL) - count(key)
                    ELSE count(key) FILTER (variants > 1)
                END, 0)::BIGINT AS violations,
       violations = 0 AS passed
FROM rules
LEFT JOIN keys USING (table_name)
GROUP BY table_name, rule_name
