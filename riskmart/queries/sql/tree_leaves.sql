-- Every leaf with the splits on the way to it: the input, threshold, side taken and that side's share of the cover.
WITH RECURSIVE node AS (
    SELECT model_version, unnest(nodes, recursive := true) FROM model_bank
), walk AS (
    SELECT *, []::STRUCT(feature VARCHAR, threshold DOUBLE, is_left BOOLEAN, share DOUBLE)[] AS path FROM node
               WHERE node_no = 0
    UNION ALL
    SELECT child.*, list_append(parent.path, {feature: parent.feature, threshold: parent.threshold,
                                              is_left: child.node_no = parent.left_no,
                                              share: child.cover / parent.cover})
    FROM walk parent
    JOIN node child ON child.model_version = parent.model_version AND child.tree_no = parent.tree_no
                   AND child.node_no IN (parent.left_no, parent.right_no)
)
SELECT model_version, row_number() OVER () AS leaf_id, leaf_value, path FROM walk WHERE feature IS NULL
