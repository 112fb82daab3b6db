-- uses: served_features, baseline_rows, model_z, model_scores, tree_leaves
-- A null month stands for the training set. Shapley values are integrated as in contributions.sql.
WITH compared AS (
    SELECT model_version, snapshot_date, row_id FROM served_features
    UNION ALL
    SELECT model_version, NULL, row_id FROM baseline_rows
), inputs AS (
    SELECT * FROM model_z SEMI JOIN compared USING (model_version, row_id)
), conditions AS (
    SELECT model_version, row_id, leaf_id, leaf_value, feature, bool_and((z < threshold) = is_left)::INT AS met,
           product(share) AS share
    FROM (SELECT model_version, leaf_id, leaf_value, unnest(path, recursive := true) FROM tree_leaves)
    JOIN inputs USING (model_version, feature)
    GROUP BY ALL
), leaf_shares AS (
    SELECT model_version, row_id, feature,
           leaf_value * (met - share)
               * coalesce((product(share) OVER rest + 4 * product((met + share) / 2) OVER rest
                   + product(met) OVER rest) / 6, 1) AS part
    FROM conditions
    WINDOW rest AS (
        PARTITION BY row_id, leaf_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
), shapley AS (
    SELECT model_version, row_id, feature, fsum(part) AS shapley_value FROM leaf_shares GROUP BY ALL
), means AS (
    SELECT model_version, snapshot_date, feature, count(*) AS n,
           favg(coalesce(coefficient * z, shapley_value, 0)) AS contribution, favg(margin) AS margin
    FROM compared
    JOIN inputs USING (model_version, row_id)
    JOIN model_scores USING (model_version, row_id)
    LEFT JOIN shapley USING (model_version, row_id, feature)
    GROUP BY ALL
), changes AS (
    SELECT served.snapshot_date, feature, model_version, trained.n AS baseline_rows, served.n AS current_rows,
           served.contribution - trained.contribution AS change, served.margin - trained.margin AS total_change
    FROM means served
    JOIN means trained USING (model_version, feature)
    WHERE served.snapshot_date IS NOT NULL AND trained.snapshot_date IS NULL
)
SELECT * EXCLUDE (change, total_change),
       CASE WHEN abs(change) < 1e-12 THEN 0 ELSE change END AS shift,
       CASE WHEN abs(total_change) < 1e-12 THEN 0 ELSE total_change END AS total_shift,
       (row_number() OVER (PARTITION BY snapshot_date ORDER BY round(abs(shift), 12) DESC, feature))::INT AS shift_rank
FROM changes
