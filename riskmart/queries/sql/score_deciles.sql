WITH sorted AS (
    SELECT snapshot_date, list(score ORDER BY score) AS xs,
           count(*) - 1 AS last FROM issued_scores GROUP BY snapshot_date
), quantiles AS (
    SELECT snapshot_date, xs[k * last // 10 + 1] AS low,
           low + coalesce(xs[k * last // 10 + 2] - low, 0) * (k * last % 10 / 10) AS quantile
    FROM sorted, generate_series(0, 10) AS steps(k)
)
SELECT loan_id, snapshot_date, model_version, score,
       1 + len(list_filter(edges, lambda edge: edge < score))::INT AS decile
FROM issued_scores
JOIN (SELECT snapshot_date, list_sort(list(DISTINCT quantile))[2:-2] AS edges FROM quantiles GROUP BY snapshot_date)
    USING (snapshot_date)
