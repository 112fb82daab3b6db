-- uses: gold_label_store
SELECT (row_number() OVER (ORDER BY loan_id NULLS LAST, snapshot_date, customer_id NULLS LAST, label))::INT AS row_no, *
FROM gold_label_store
QUALIFY row_no <= 20
