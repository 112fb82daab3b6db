-- uses: bronze_financials
WITH without_placeholders AS (
    SELECT COLUMNS('customer_id|type_of_loan|credit_mix|credit_history_age|^payment_|snapshot_date'),
           regexp_replace(COLUMNS('income|monthly|^num_|rate|delay|limit|debt|ratio|emi'), '^__.*__$', '')
    FROM bronze_financials
), numbers AS (
    SELECT COLUMNS('customer_id|type_of_loan|credit_mix|credit_history_age|^payment_|snapshot_date'),
           try_cast(regexp_extract(COLUMNS('income|monthly|^num_|rate|delay|limit|debt|ratio|emi'),
               '-?\d+\.?\d*') AS DOUBLE)
    FROM without_placeholders
)
SELECT customer_id, annual_income, monthly_inhand_salary,
       try_cast(trunc(COLUMNS(['num_bank_accounts', 'num_credit_card', 'interest_rate', 'num_of_loan'])) AS INT),
       type_of_loan,
       try_cast(trunc(COLUMNS(['delay_from_due_date', 'num_of_delayed_payment'])) AS INT),
       changed_credit_limit, num_credit_inquiries, credit_mix, outstanding_debt, credit_utilization_ratio,
       try_cast(regexp_extract(credit_history_age, '(\d+) Years', 1) AS DOUBLE)
           + try_cast(regexp_extract(credit_history_age, 'and (\d+) Months', 1) AS DOUBLE) / 12 AS credit_history_age,
       payment_of_min_amount, total_emi_per_month, amount_invested_monthly,
       CASE WHEN payment_behaviour = '!@9#%8' THEN 'Unknown' ELSE payment_behaviour END AS payment_behaviour,
       monthly_balance, snapshot_date
FROM numbers
