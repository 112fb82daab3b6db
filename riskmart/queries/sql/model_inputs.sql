SELECT unnest(['age', 'annual_income', 'monthly_inhand_salary', 'num_bank_accounts', 'num_credit_card', 'interest_rate',
               'num_of_loan', 'delay_from_due_date', 'num_of_delayed_payment', 'changed_credit_limit',
               'num_credit_inquiries',
               'outstanding_debt', 'credit_utilization_ratio', 'credit_history_age', 'total_emi_per_month',
               'amount_invested_monthly', 'monthly_balance', 'num_fin_products', 'emi_to_salary', 'debt_to_salary'])
                   AS feature,
       true AS is_numeric
UNION ALL
SELECT 'fe_' || unnest(generate_series(1, 20)), true
UNION ALL
SELECT unnest(['credit_mix_good', 'credit_mix_standard', 'credit_mix_bad', 'payment_of_min_amount_yes',
               'payment_of_min_amount_no', 'payment_of_min_amount_nm', 'spend_high', 'spend_low', 'payment_small',
               'payment_medium', 'payment_large']),
       false
