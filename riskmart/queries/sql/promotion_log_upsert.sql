SELECT run_date, (dense_rank() OVER (ORDER BY run_date))::INT AS decision_no, challenger, challenger_test_auc,
       champion_test_auc,
       promoted, count(*) OVER (PARTITION BY run_date) AS attempts,
       CASE WHEN promoted AND champion_test_auc IS NULL THEN 'first model' WHEN promoted THEN 'promoted' END AS marker
FROM promotion_log
QUALIFY line_no = max(line_no) OVER (PARTITION BY run_date)
