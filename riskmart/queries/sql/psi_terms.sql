-- uses: served_features, baseline_rows, input_values, model_scores, coverage_shift
-- The bins of every input, and of the score under the name model_score, in every monitored month.
WITH observed AS (
    SELECT snapshot_date, model_version, feature, value
    FROM (FROM served_features UNION ALL BY NAME FROM baseline_rows)
    JOIN input_values USING (row_id)
    WHERE has_clickstream_history OR NOT starts_with(feature, 'fe_')
    UNION ALL
    SELECT NULL, model_version, 'model_score', score FROM baseline_rows JOIN model_scores USING (model_version, row_id)
    UNION ALL
    SELECT snapshot_date, c.model_version, 'model_score',
           score FROM issued_scores JOIN coverage_shift c USING (snapshot_date)
), sorted AS (
    SELECT model_version, feature, coalesce(list(value ORDER BY value) FILTER (value IS NOT NULL), []) AS xs,
           count(value) - 1 AS last, count(DISTINCT value) <= 10 AS is_discrete
    FROM observed
    WHERE snapshot_date IS NULL
    GROUP BY model_version, feature
), cut AS (
    SELECT model_version, feature, is_discrete,
           CASE WHEN is_discrete THEN list_sort(list_distinct(xs))
                ELSE list_sort(list_distinct(list_transform(range(11), lambda k: xs[k * last // 10 + 1]
                     + coalesce(xs[k * last // 10 + 2] - xs[k * last // 10 + 1], 0) * (k * last % 10 / 10))))[2:-2]
           END AS cuts
    FROM sorted
), binned AS (
    SELECT snapshot_date, model_version, feature,
           CASE WHEN value IS NULL THEN 'missing' WHEN NOT is_discrete THEN 'range'
                WHEN list_contains(cuts, value) THEN 'value' ELSE 'unseen' END AS bin_kind,
           CASE bin_kind WHEN 'range' THEN len(list_filter(cuts, lambda edge: edge <= value + 1e-9))
                WHEN 'value' THEN list_position(cuts, value) - 1 ELSE 0 END::INT AS bin_no,
           CASE bin_kind WHEN 'range' THEN cuts[bin_no] WHEN 'value' THEN value END AS bin_value
    FROM observed
    JOIN cut USING (model_version, feature)
), counted AS (
    SELECT *, count(*) AS n FROM binned GROUP BY ALL
), sides AS (
    SELECT month AS snapshot_date, model_version, feature, bin_kind, bin_no, bin_value,
           coalesce(sum(n) FILTER (counted.snapshot_date IS NULL), 0)::BIGINT AS baseline_rows,
           coalesce(sum(n) FILTER (counted.snapshot_date = month), 0)::BIGINT AS current_rows
    FROM counted
    JOIN (SELECT DISTINCT snapshot_date AS month, model_version, feature FROM counted) USING (model_version, feature)
    WHERE coalesce(counted.snapshot_date, month) = month
    GROUP BY month, model_version, feature, bin_kind, bin_no, bin_value
)
SELECT * EXCLUDE (r, c), (c - r) * ln(c / r) AS psi_term
FROM (
    SELECT *, greatest(baseline_rows / sum(baseline_rows) OVER side, 0.0001) AS r,
           greatest(current_rows / sum(current_rows) OVER side, 0.0001) AS c
    FROM sides
    WINDOW side AS (PARTITION BY snapshot_date, feature)
)
