-- uses: silver_loans, champion_terms
SELECT snapshot_date, count(*) AS originations, model_version, model_type, promoted_on
FROM silver_loans
LEFT JOIN champion_terms ON snapshot_date >= promoted_on AND snapshot_date < replaced_on
WHERE mob = 0
GROUP BY ALL
