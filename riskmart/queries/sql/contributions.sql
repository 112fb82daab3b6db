-- uses: champion_terms, model_z, numbered_features, tree_leaves
-- Contributions under the latest champion and the newest model of each family.
-- A Shapley value is the integral, over the chance t that each other input is known, of an input's marginal worth.
-- With at most three inputs on a path that is a parabola in t, which Simpson's rule integrates exactly.
WITH explained_models AS (
    SELECT model_version, model_type, intercept FROM model_bank
    QUALIFY train_date = max(train_date) OVER (PARTITION BY model_type)
         OR model_version = (SELECT arg_max(model_version, promoted_on) FROM champion_terms)
), inputs AS (
    SELECT model_z.*, loan_id, snapshot_date, model_type, intercept,
           CASE WHEN min(z) OVER input = max(z) OVER input THEN z ELSE avg(z) OVER input END AS mean_z
    FROM model_z
    JOIN explained_models USING (model_version)
    JOIN numbered_features USING (row_id)
    WHERE snapshot_date >= DATE '2023-09-01' AND has_clickstream_history
    WINDOW input AS (PARTITION BY model_version, feature)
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
    SELECT model_version, row_id, feature,
           sum(part::DECIMAL(18, 14))::DOUBLE AS shapley_value
    FROM leaf_shares
    GROUP BY ALL
), tree_means AS (
    SELECT model_version,
           sum(leaf_value * coalesce(list_product(list_transform(path, lambda step: step.share)), 1)) AS tree_mean
    FROM tree_leaves
    GROUP BY model_version
)
SELECT model_version, model_type, row_id, loan_id, snapshot_date, feature, is_numeric, value, z,
       coalesce(coefficient * (z - mean_z), shapley_value, 0) AS contribution,
       intercept + coalesce(sum(coefficient * mean_z) OVER (PARTITION BY model_version, row_id), tree_mean)
           AS base_value
FROM inputs
LEFT JOIN shapley USING (model_version, row_id, feature)
LEFT JOIN tree_means USING (model_version)
