-- uses: delivered_rows
SELECT source_table, snapshot_date, count(*) AS row_count,
       count(*) FILTER (date_trunc('month', received_on) > snapshot_date) AS late_rows,
       max(received_on) AS last_received_on
FROM delivered_rows
WHERE snapshot_date IS NOT NULL
GROUP BY source_table, snapshot_date
