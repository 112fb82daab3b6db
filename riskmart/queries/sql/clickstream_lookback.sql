-- uses: silver_clickstream
SELECT customer_id, (snapshot_date + to_months(ahead::INT))::DATE AS target_month,
       avg(COLUMNS('^fe_')), count(*)::INT AS clickstream_months_used
FROM silver_clickstream, generate_series(1, 3) AS steps(ahead)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, target_month
