-- uses: bronze_loans
WITH numbers_only AS (
    SELECT loan_id, customer_id, loan_start_date, snapshot_date,
           regexp_extract(COLUMNS('tenure|installment_num|_amt|balance'), '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1)
    FROM bronze_loans
), exact AS (
    SELECT loan_id, customer_id, loan_start_date, snapshot_date,
           coalesce(try_cast(COLUMNS('tenure|installment_num|_amt|balance') AS DECIMAL(24, 6)), 0)
    FROM numbers_only
), millionths AS (
    SELECT *, (overdue_amt * 1000000)::HUGEINT AS owed, (due_amt * 1000000)::HUGEINT AS instalment FROM exact
)
SELECT loan_id, customer_id,
       try_cast(regexp_extract(loan_start_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS loan_start_date,
       coalesce(try_cast(trunc(tenure) AS INT), 0) AS tenure,
       coalesce(try_cast(trunc(installment_num) AS INT), 0) AS installment_num,
       COLUMNS('_amt|balance')::DOUBLE,
       snapshot_date,
       coalesce(try_cast(trunc(installment_num) AS INT), 0) AS mob,
       (CASE WHEN instalment > 0 THEN owed // instalment + (owed % instalment > 0)::INT ELSE 0 END)::INT
           AS installments_missed,
       CASE WHEN installments_missed > 0
           THEN (snapshot_date - to_months(installments_missed))::DATE END AS first_missed_date,
       (CASE WHEN owed > 0 THEN snapshot_date - first_missed_date ELSE 0 END)::INT AS dpd
FROM millionths
