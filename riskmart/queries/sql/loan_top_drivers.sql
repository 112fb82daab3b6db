-- uses: champion_contributions
SELECT loan_id, snapshot_date,
       (row_number() OVER (PARTITION BY row_id ORDER BY contribution DESC, feature))::INT AS driver_rank,
       feature, value AS raw_value, contribution
FROM champion_contributions
WHERE contribution > 0
QUALIFY driver_rank <= 3
