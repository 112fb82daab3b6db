-- uses: silver_attributes, silver_financials, silver_loans
WITH matches AS (
    SELECT snapshot_date,
           (SELECT count(*) FROM silver_attributes s WHERE s.customer_id = l.customer_id
               AND s.snapshot_date = l.snapshot_date) AS a,
           (SELECT count(*) FROM silver_financials s WHERE s.customer_id = l.customer_id
               AND s.snapshot_date = l.snapshot_date) AS f
    FROM silver_loans l
    WHERE mob = 0
)
SELECT snapshot_date, count(*) AS originations, count(*) FILTER (a = 0) AS no_attributes,
       count(*) FILTER (f = 0) AS no_financials,
       count(*) FILTER (a = 0 OR f = 0) AS lost, count(*) FILTER (a * f = 1) AS matched_once,
       count(*) FILTER (a * f > 1) AS multiplied, sum(a * f)::BIGINT AS feature_rows
FROM matches
GROUP BY snapshot_date
