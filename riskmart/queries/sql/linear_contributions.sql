-- uses: contributions
SELECT loan_id, snapshot_date, model_version, feature, z, contribution, base_value
FROM contributions
WHERE model_version = (SELECT arg_max(model_version, train_date) FROM model_bank WHERE model_type = 'logistic')
