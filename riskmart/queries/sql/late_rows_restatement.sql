-- uses: delivered_rows, bronze_loans, bronze_clickstream, bronze_attributes, bronze_financials, period_months
WITH new AS (
    SELECT * FROM delivered_rows WHERE received_on >= DATE '2024-12-01'
), ledger AS (
    SELECT *, try_cast(regexp_extract(installment_num, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DOUBLE) AS number,
           coalesce(try_cast(trunc(number) AS INT), 0) AS mob
    FROM bronze_loans
), labels AS (
    SELECT snapshot_date, count(*) FILTER (received_on < DATE '2024-12-01') AS labels_before, count(*) AS labels_after
    FROM ledger WHERE mob = 6 GROUP BY snapshot_date
), clicks AS (
    SELECT customer_id, (snapshot_date + to_months(ahead::INT))::DATE AS snapshot_date,
           count(*) FILTER (received_on < DATE '2024-12-01') AS early_clicks, count(*) AS all_clicks
    FROM bronze_clickstream, generate_series(1, 3) AS steps(ahead) GROUP BY 1, 2
), features AS (
    SELECT snapshot_date, count(*) FILTER (early) AS features_before, count(*) AS features_after,
           sum(early_clicks) FILTER (early) AS clicks_used_before, sum(all_clicks) AS clicks_used_after
    FROM (
        SELECT snapshot_date, early_clicks, all_clicks,
               greatest(l.received_on, a.received_on, f.received_on) < DATE '2024-12-01' AS early
        FROM ledger l
        JOIN bronze_attributes a USING (customer_id, snapshot_date)
        JOIN bronze_financials f USING (customer_id, snapshot_date)
        LEFT JOIN clicks USING (customer_id, snapshot_date)
        WHERE mob = 0
    )
    GROUP BY snapshot_date
)
SELECT m.snapshot_date,
       (SELECT count(*) FROM new WHERE new.snapshot_date = m.snapshot_date) AS new_rows,
       EXISTS (FROM new WHERE new.snapshot_date = m.snapshot_date AND source_table = 'loan_daily') AS labels_rebuilt,
       EXISTS (
           FROM new
           WHERE CASE WHEN source_table = 'clickstream'
               THEN date_diff('month', new.snapshot_date, m.snapshot_date) IN (1, 2, 3)
                      ELSE new.snapshot_date = m.snapshot_date END
       ) AS features_rebuilt,
       coalesce(COLUMNS('_before|_after'), 0)::BIGINT
FROM period_months m
LEFT JOIN labels USING (snapshot_date)
LEFT JOIN features USING (snapshot_date)
