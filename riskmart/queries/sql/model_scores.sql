-- uses: model_z, numbered_features
-- Every feature row under every stored model. Sums are taken in decimals, so equal inputs tie exactly.
WITH RECURSIVE node AS (
    SELECT model_version, unnest(nodes, recursive := true) FROM model_bank
), tree_inputs AS (
    SELECT model_version, row_id, feature, z FROM model_z WHERE coefficient IS NULL
), visited AS (
    SELECT model_version, row_id, tree_no, node_no FROM numbered_features, node WHERE node_no = 0
    UNION ALL
    SELECT model_version, row_id, tree_no, CASE WHEN z < threshold THEN left_no ELSE right_no END
    FROM visited
    JOIN node USING (model_version, tree_no, node_no)
    JOIN tree_inputs USING (model_version, row_id, feature)
), terms AS (
    SELECT model_version, row_id, coefficient * z AS term FROM model_z
    UNION ALL
    SELECT model_version, row_id, leaf_value FROM visited JOIN node USING (model_version, tree_no, node_no)
)
SELECT model_version, row_id, intercept + total::DOUBLE AS margin, 1 / (1 + exp(-margin)) AS score
FROM (SELECT model_version, row_id, sum(term::DECIMAL(18, 14)) AS total FROM terms GROUP BY model_version, row_id)
JOIN model_bank USING (model_version)
