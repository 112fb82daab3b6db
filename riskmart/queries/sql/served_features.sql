-- uses: numbered_features, champion_terms
-- The feature rows of months with a champion.
SELECT row_id, loan_id, customer_id, snapshot_date, has_clickstream_history, model_version
FROM numbered_features
JOIN champion_terms ON snapshot_date >= promoted_on AND snapshot_date < replaced_on
