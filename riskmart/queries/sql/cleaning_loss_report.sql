-- uses: bronze_attributes, bronze_financials
WITH cells AS (
    SELECT snapshot_date, 'age' AS column_name, age AS cell FROM bronze_attributes
    UNION ALL
    SELECT snapshot_date, column_name, cell
    FROM bronze_financials UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        annual_income, monthly_inhand_salary, num_bank_accounts, num_credit_card, interest_rate, delay_from_due_date,
        num_of_delayed_payment, changed_credit_limit, num_credit_inquiries, outstanding_debt, credit_utilization_ratio,
        total_emi_per_month, amount_invested_monthly, monthly_balance
    ))
), limits(column_name, is_whole, low, high) AS (
    VALUES ('age', true, 18, 100), ('num_bank_accounts', true, 0, 10), ('num_credit_card', true, 0, 10),
           ('interest_rate', true, 0, 40), ('delay_from_due_date', true, -2147483648, 2147483647),
           ('num_of_delayed_payment', true, 0, 30), ('num_credit_inquiries', false, 0, 30),
           ('total_emi_per_month', false, 0, 2000)
), fates AS (
    SELECT column_name, snapshot_date,
           try_cast(regexp_extract(cell, CASE WHEN column_name = 'age' THEN '\d+' ELSE '-?\d+\.?\d*' END) AS DOUBLE)
               AS number,
           CASE WHEN cell IS NULL THEN 'missing'
                WHEN column_name <> 'age' AND regexp_matches(cell, '^__.*__$') THEN 'placeholder'
                WHEN NOT regexp_matches(cell, '\d') THEN 'unreadable'
                WHEN CASE WHEN is_whole THEN trunc(number) ELSE number END NOT BETWEEN low AND high THEN 'out of range'
                ELSE 'kept' END AS fate
    FROM cells
    LEFT JOIN limits USING (column_name)
)
SELECT column_name, snapshot_date, count(*) AS row_count,
       count(*) FILTER (fate = 'missing') AS missing_rows, count(*) FILTER (fate = 'placeholder') AS placeholder_rows,
       count(*) FILTER (fate = 'unreadable') AS unreadable_rows,
       count(*) FILTER (fate = 'out of range') AS out_of_range_rows,
       count(*) FILTER (fate = 'kept') AS kept_rows
FROM fates
GROUP BY column_name, snapshot_date
