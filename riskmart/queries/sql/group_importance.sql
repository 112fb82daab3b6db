-- uses: champion_contributions
WITH groups AS (
    SELECT snapshot_date, feature_group, count(DISTINCT feature)::INT AS n_inputs,
           sum(abs(contribution)) / count(DISTINCT row_id) AS importance
    FROM champion_contributions
    GROUP BY feature_group, ROLLUP (snapshot_date)
)
SELECT *, importance / nullif(sum(importance) OVER (PARTITION BY snapshot_date), 0) AS share,
       (row_number() OVER (PARTITION BY snapshot_date ORDER BY importance DESC, feature_group))::INT AS group_rank
FROM groups
