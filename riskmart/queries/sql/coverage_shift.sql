-- uses: served_features, baseline_rows
SELECT snapshot_date, model_version, current_share, baseline_share, current_share - baseline_share AS rise,
       CASE WHEN rise > 0.25 THEN 'act' WHEN rise > 0.10 THEN 'watch' ELSE 'ok' END AS status
FROM (
    SELECT snapshot_date, model_version, avg(1 - has_clickstream_history::INT) AS current_share
    FROM served_features GROUP BY ALL
)
JOIN (
    SELECT model_version, avg(1 - has_clickstream_history::INT) AS baseline_share
    FROM baseline_rows GROUP BY ALL
) USING (model_version)
