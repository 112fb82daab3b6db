-- uses: scored_outcomes
WITH quantiles AS (
    SELECT xs[k * last // 10 + 1] AS low,
           low + coalesce(xs[k * last // 10 + 2] - low, 0) * (k * last % 10 / 10) AS quantile
    FROM (SELECT list(score ORDER BY score) AS xs, count(*) - 1 AS last FROM scored_outcomes),
        generate_series(0, 10) AS steps(k)
), bucketed AS (
    SELECT score, label, 1 + len(list_filter(edges, lambda edge: edge < score))::INT AS decile
    FROM scored_outcomes, (SELECT list_sort(list(DISTINCT quantile))[2:-2] AS edges FROM quantiles)
)
SELECT decile, count(*) AS n, avg(score) AS predicted, avg(label) AS actual
FROM bucketed
GROUP BY ROLLUP (decile)
HAVING n > 0
