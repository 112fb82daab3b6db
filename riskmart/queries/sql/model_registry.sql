-- uses: run_rows
WITH sizes AS (
    SELECT run_date AS train_date, count(*) FILTER (split_name = 'train') AS train_rows,
           count(*) FILTER (split_name = 'val') AS val_rows, count(*) FILTER (split_name = 'test') AS test_rows,
           avg(label) AS refit_bad_rate
    FROM run_rows
    GROUP BY run_date
)
SELECT model_version, model_type, train_date, hp_params, (train_date - INTERVAL 8 MONTH)::DATE AS train_end,
       (train_date - INTERVAL 7 MONTH)::DATE AS val_start, (train_date - INTERVAL 6 MONTH)::DATE AS test_start,
       len(inputs)::INT AS n_inputs, len(list_filter(nodes, lambda node: node.node_no = 0))::INT AS n_trees,
       results.auc_val, results.auc_test, 2 * results.auc_test - 1 AS gini_test, coalesce(COLUMNS('_rows$'), 0),
       refit_bad_rate
FROM model_bank
LEFT JOIN sizes USING (train_date)
