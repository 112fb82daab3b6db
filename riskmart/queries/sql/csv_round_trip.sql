SELECT nullif(COLUMNS(* EXCLUDE (received_on)), ''), received_on
FROM customer_attributes
