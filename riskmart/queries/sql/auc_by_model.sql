-- uses: roc_curve
-- The area under the curve, by trapezoids.
WITH strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER falling) * (tpr + lag(tpr, 1, 0) OVER falling) / 2 AS area
    FROM roc_curve
    WINDOW falling AS (PARTITION BY model_version ORDER BY threshold DESC)
)
SELECT model_version, max(bads_above + goods_above) AS n, max(bads_above) AS bads, sum(area) AS auc,
       2 * auc - 1 AS gini, max(tpr - fpr) AS ks
FROM strips
GROUP BY model_version
