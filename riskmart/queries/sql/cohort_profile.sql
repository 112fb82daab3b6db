-- uses: last_run_rows
SELECT snapshot_date, count(*) AS n, avg(label) AS bad_rate, avg(has_clickstream_history::INT) AS clickstream_coverage
FROM last_run_rows
GROUP BY snapshot_date
