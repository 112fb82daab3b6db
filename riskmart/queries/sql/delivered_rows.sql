-- Every row of the four sources, with its landing month and its other values as a list.
SELECT *, CASE WHEN regexp_full_match(month_text, '\d{4}-(0[1-9]|1[0-2])-01')
           THEN try_cast(month_text AS DATE) END AS snapshot_date
FROM (
    SELECT 'loan_daily' AS source_table, snapshot_date AS month_text, received_on, customer_id,
           [*COLUMNS(* EXCLUDE (snapshot_date, received_on))] AS cells
    FROM loan_daily
    UNION ALL
    SELECT 'customer_attributes', snapshot_date, received_on, customer_id,
           [*COLUMNS(* EXCLUDE (snapshot_date, received_on))]
    FROM customer_attributes
    UNION ALL
    SELECT 'customer_financials', snapshot_date, received_on, customer_id,
           [*COLUMNS(* EXCLUDE (snapshot_date, received_on))]
    FROM customer_financials
    UNION ALL
    SELECT 'clickstream', snapshot_date, received_on, customer_id, [*COLUMNS(* EXCLUDE (snapshot_date, received_on))]
    FROM clickstream
)
