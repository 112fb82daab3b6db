-- uses: gold_label_store
SELECT (snapshot_date - INTERVAL 6 MONTH)::DATE AS cohort_month,
       count(*) AS n, count(*) FILTER (label = 1) AS bads, bads / n AS bad_rate
FROM gold_label_store
GROUP BY cohort_month
