-- uses: run_rows, champion_terms, test_month_auc
SELECT b.model_version AS challenger, b.train_date AS run_date,
       (SELECT count(*) FROM run_rows r WHERE r.run_date = b.train_date AND split_name = 'test') AS test_rows,
       b.results.auc_test AS challenger_test_auc, c.model_version AS champion, t.auc AS champion_test_auc,
       c.model_version IS NULL OR coalesce(b.results.auc_test >= t.auc + 0.02, false) AS promote
FROM model_bank b
LEFT JOIN champion_terms c ON b.train_date > promoted_on AND b.train_date <= replaced_on
LEFT JOIN test_month_auc t ON t.run_date = b.train_date AND t.model_version = c.model_version
