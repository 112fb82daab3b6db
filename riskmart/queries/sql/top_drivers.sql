-- uses: feature_drivers
SELECT driver_rank, feature, share, higher_value_raises_risk,
       (SELECT cumulative_share FROM feature_drivers WHERE driver_rank = 10) AS top10_share,
       (SELECT min(driver_rank) FROM feature_drivers WHERE cumulative_share >= 0.8) AS inputs_for_80
FROM feature_drivers
WHERE driver_rank <= 15
