SELECT nullif(COLUMNS(* EXCLUDE (snapshot_date, received_on)), ''), try_cast(snapshot_date AS DATE) AS snapshot_date,
       received_on
FROM customer_attributes
WHERE regexp_full_match(snapshot_date, '\d{4}-(0[1-9]|1[0-2])-01')
