SELECT model_version,
       (row_number() OVER (PARTITION BY model_version ORDER BY abs(coefficient) DESC, feature))::INT AS magnitude_rank,
       feature, coefficient
FROM (SELECT model_version, unnest(inputs, recursive := true) FROM model_bank WHERE model_type = 'logistic')
QUALIFY magnitude_rank <= 10
