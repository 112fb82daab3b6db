-- uses: gold_feature_store
-- Feature rows with a number that tells repeats apart, and without the columns that no model uses.
SELECT row_number() OVER () AS row_id,
       COLUMNS(lambda name: name NOT LIKE 'occupation%' AND name NOT IN (
           'type_of_loan', 'credit_mix', 'payment_of_min_amount', 'payment_behaviour', 'clickstream_months_used'))
FROM gold_feature_store
