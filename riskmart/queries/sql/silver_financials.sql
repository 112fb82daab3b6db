-- uses: lenient_financials
SELECT * REPLACE (
    CASE WHEN num_bank_accounts BETWEEN 0 AND 10 THEN num_bank_accounts END AS num_bank_accounts,
    CASE WHEN num_credit_card BETWEEN 0 AND 10 THEN num_credit_card END AS num_credit_card,
    CASE WHEN interest_rate BETWEEN 0 AND 40 THEN interest_rate END AS interest_rate,
    CASE WHEN num_of_delayed_payment BETWEEN 0 AND 30 THEN num_of_delayed_payment END AS num_of_delayed_payment,
    CASE WHEN num_credit_inquiries BETWEEN 0 AND 30 THEN num_credit_inquiries END AS num_credit_inquiries,
    CASE WHEN total_emi_per_month BETWEEN 0 AND 2000 THEN total_emi_per_month END AS total_emi_per_month,
    CASE WHEN trim(type_of_loan, ' ') <> ''
         THEN 1 + len(regexp_extract_all(type_of_loan, ',\s*(?:and\s+)?|\s+and\s+'))::INT ELSE 0 END AS num_of_loan
)
FROM lenient_financials
