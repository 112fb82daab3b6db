-- uses: silver_loans
WITH banded AS (
    SELECT loan_id, snapshot_date,
           max(CASE WHEN dpd >= 90 THEN 90 WHEN dpd >= 60 THEN 60 WHEN dpd >= 30 THEN 30 ELSE 0 END) AS band
    FROM silver_loans
    WHERE loan_id IS NOT NULL
    GROUP BY ALL
), moves AS (
    SELECT earlier.snapshot_date, earlier.band AS from_band, later.band AS to_band, count(*) AS loans
    FROM banded earlier
    LEFT JOIN banded later
           ON later.loan_id = earlier.loan_id AND later.snapshot_date = earlier.snapshot_date + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *,
       CASE WHEN to_band IS NOT NULL
            THEN loans / sum(loans) FILTER (to_band IS NOT NULL) OVER (PARTITION BY snapshot_date, from_band)
       END AS roll_rate
FROM moves
