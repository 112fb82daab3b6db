-- uses: silver_loans, silver_attributes, silver_financials, clickstream_lookback
SELECT loan_id, customer_id, snapshot_date, age, occupation, f.* EXCLUDE (customer_id, snapshot_date),
       coalesce(COLUMNS('^fe_'), 0),
       coalesce(c.clickstream_months_used, 0) AS clickstream_months_used,
       c.clickstream_months_used IS NOT NULL AS has_clickstream_history,
       num_bank_accounts + num_credit_card + num_of_loan AS num_fin_products,
       CASE WHEN monthly_inhand_salary > 0 THEN total_emi_per_month / monthly_inhand_salary END AS emi_to_salary,
       CASE WHEN monthly_inhand_salary > 0 THEN outstanding_debt / monthly_inhand_salary END AS debt_to_salary,
       coalesce(occupation = 'Accountant', false)::INT AS occupation_accountant,
       coalesce(occupation = 'Architect', false)::INT AS occupation_architect,
       coalesce(occupation = 'Developer', false)::INT AS occupation_developer,
       coalesce(occupation = 'Doctor', false)::INT AS occupation_doctor,
       coalesce(occupation = 'Engineer', false)::INT AS occupation_engineer,
       coalesce(occupation = 'Entrepreneur', false)::INT AS occupation_entrepreneur,
       coalesce(occupation = 'Journalist', false)::INT AS occupation_journalist,
       coalesce(occupation = 'Lawyer', false)::INT AS occupation_lawyer,
       coalesce(occupation = 'Manager', false)::INT AS occupation_manager,
       coalesce(occupation = 'Mechanic', false)::INT AS occupation_mechanic,
       coalesce(occupation = 'Media_Manager', false)::INT AS occupation_media_manager,
       coalesce(occupation = 'Musician', false)::INT AS occupation_musician,
       coalesce(occupation = 'Scientist', false)::INT AS occupation_scientist,
       coalesce(occupation = 'Teacher', false)::INT AS occupation_teacher,
       coalesce(occupation = 'Writer', false)::INT AS occupation_writer,
       coalesce(credit_mix = 'Good', false)::INT AS credit_mix_good,
       coalesce(credit_mix = 'Standard', false)::INT AS credit_mix_standard,
       coalesce(credit_mix = 'Bad', false)::INT AS credit_mix_bad,
       coalesce(payment_of_min_amount = 'Yes', false)::INT AS payment_of_min_amount_yes,
       coalesce(payment_of_min_amount = 'No', false)::INT AS payment_of_min_amount_no,
       coalesce(payment_of_min_amount = 'NM', false)::INT AS payment_of_min_amount_nm,
       coalesce(starts_with(payment_behaviour, 'High_spent'), false)::INT AS spend_high,
       coalesce(starts_with(payment_behaviour, 'Low_spent'), false)::INT AS spend_low,
       coalesce(contains(payment_behaviour, 'Small_value'), false)::INT AS payment_small,
       coalesce(contains(payment_behaviour, 'Medium_value'), false)::INT AS payment_medium,
       coalesce(contains(payment_behaviour, 'Large_value'), false)::INT AS payment_large
FROM silver_loans
JOIN silver_attributes USING (customer_id, snapshot_date)
JOIN silver_financials f USING (customer_id, snapshot_date)
LEFT JOIN (SELECT * RENAME (target_month AS snapshot_date) FROM clickstream_lookback) c
    USING (customer_id, snapshot_date)
WHERE mob = 0
