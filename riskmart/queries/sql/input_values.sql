-- uses: numbered_features
-- One row per feature row and model input.
SELECT row_id::BIGINT AS row_id, feature, value
FROM (SELECT COLUMNS(* EXCLUDE (loan_id, customer_id, snapshot_date, has_clickstream_history))::DOUBLE
    FROM numbered_features)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_id))))
