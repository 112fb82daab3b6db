-- uses: input_values, preprocessor_fit, last_run_rows
WITH scaled AS (
    SELECT row_id, feature,
           CASE WHEN NOT is_numeric THEN value
                WHEN value IS NULL THEN (fill_value - center) / spread
                ELSE (least(greatest(value, cap_low), cap_high) - center) / spread END AS z
    FROM input_values
    JOIN preprocessor_fit USING (feature)
), wide AS (
    PIVOT scaled ON feature IN (
        'age', 'annual_income', 'monthly_inhand_salary', 'num_bank_accounts', 'num_credit_card', 'interest_rate',
        'num_of_loan', 'delay_from_due_date', 'num_of_delayed_payment', 'changed_credit_limit', 'num_credit_inquiries',
        'outstanding_debt', 'credit_utilization_ratio', 'credit_history_age', 'total_emi_per_month',
        'amount_invested_monthly', 'monthly_balance', 'num_fin_products', 'emi_to_salary', 'debt_to_salary', 'fe_1',
        'fe_2', 'fe_3', 'fe_4', 'fe_5', 'fe_6', 'fe_7', 'fe_8', 'fe_9', 'fe_10', 'fe_11', 'fe_12', 'fe_13', 'fe_14',
        'fe_15', 'fe_16', 'fe_17', 'fe_18', 'fe_19', 'fe_20', 'credit_mix_good', 'credit_mix_standard',
        'credit_mix_bad', 'payment_of_min_amount_yes', 'payment_of_min_amount_no', 'payment_of_min_amount_nm',
        'spend_high', 'spend_low', 'payment_small', 'payment_medium', 'payment_large'
    ) USING first(z) GROUP BY row_id
)
SELECT loan_id, snapshot_date, split_name, label, wide.* EXCLUDE (row_id)
FROM last_run_rows
JOIN wide USING (row_id)
WHERE NOT EXISTS (FROM preprocessor_fit WHERE fill_value IS NULL)
