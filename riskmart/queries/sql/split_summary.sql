-- uses: period_months, run_rows
SELECT run_date, split_name, (run_date - INTERVAL 8 MONTH)::DATE AS train_end,
       (run_date - INTERVAL 7 MONTH)::DATE AS val_start,
       (run_date - INTERVAL 6 MONTH)::DATE AS test_start, count(label) AS n,
       list_sort(list_distinct(list(strftime(snapshot_date, '%Y-%m')))) AS cohort_months, avg(label) AS bad_rate
FROM (SELECT snapshot_date AS run_date, unnest(['train', 'val', 'test']) AS split_name FROM period_months)
LEFT JOIN run_rows USING (run_date, split_name)
WHERE run_date >= DATE '2023-09-01'
GROUP BY run_date, split_name
