-- uses: contributions, champion_terms
SELECT *, CASE WHEN starts_with(feature, 'fe_') THEN 'Clickstream (anonymous)'
               WHEN feature IN ('num_fin_products', 'emi_to_salary', 'debt_to_salary') THEN 'Engineered ratios'
               WHEN is_numeric THEN 'Profile and financial numbers'
               ELSE 'Credit and payment flags' END AS feature_group
FROM contributions
WHERE model_version = (SELECT arg_max(model_version, promoted_on) FROM champion_terms)
