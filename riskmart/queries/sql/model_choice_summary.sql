SELECT model_version, train_date AS run_date, selection.val_auc_boosted - selection.val_auc_logistic AS boosted_lead,
       CASE WHEN selection.val_auc_logistic >= selection.val_auc_boosted - 0.05
           THEN 'logistic' ELSE 'boosted' END AS rule_choice,
       model_type, count(*) OVER () AS runs, count(*) FILTER (boosted_lead > 0) OVER () AS runs_led,
       row_number() OVER (ORDER BY boosted_lead DESC, train_date) = 1 AS is_largest_lead
FROM model_bank
