"""Exact Shapley values for shallow trees, based on Lundberg, Erion and Lee (2018).

A tree is a sum of leaves and Shapley values are additive, so each leaf is explained independently. A leaf's
expected value given a set of known features depends only on which of its few path conditions the row satisfies.
All combinations are precomputed once per model, so each row needs only comparisons and table lookups.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from math import comb, inf, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from riskmart.models.model import CreditModel, Tree


class _PathCondition(NamedTuple):
    """A path's condition on one feature, ``low <= z < high``, and the ``share`` of training weight satisfying it."""

    low: float = -inf
    high: float = inf
    share: float = 1.0


def _iter_leaves(
    tree: Tree, node_no: int, path: dict[str, _PathCondition]
) -> Iterator[tuple[float, dict[str, _PathCondition]]]:
    """Yield each leaf's value and path conditions by feature. Splits on the same feature merge into one condition."""
    node = tree[node_no]
    if node.is_leaf:
        yield node.leaf_value, path
        return
    parent_condition = path.get(node.feature, _PathCondition())
    left = parent_condition._replace(high=min(parent_condition.high, node.threshold))
    right = parent_condition._replace(low=max(parent_condition.low, node.threshold))
    for child_no, condition in ((node.left_no, left), (node.right_no, right)):
        share = parent_condition.share * tree[child_no].cover / node.cover
        yield from _iter_leaves(
            tree, child_no, path | {node.feature: condition._replace(share=share)}
        )


def _all_leaves(model: CreditModel) -> list[tuple[float, dict[str, _PathCondition]]]:
    return [leaf for tree in model.trees for leaf in _iter_leaves(tree, 0, {})]


def _shapley_table(leaf_value: float, shares: Sequence[float]) -> np.ndarray:
    """Build a leaf's Shapley value lookup table, indexed by path feature and then by whether each condition holds.

    A feature in the coalition multiplies the leaf value by 1 or 0; any other feature multiplies it by its share.
    """
    depth = len(shares)
    table = np.zeros((depth,) + (2,) * depth)
    for satisfied, coalition in product(product((0, 1), repeat=depth), repeat=2):
        payoff = leaf_value * prod(
            satisfied[i] if coalition[i] else shares[i] for i in range(depth)
        )
        for feature_idx in range(depth):
            weight = 1 / (
                depth * comb(depth - 1, sum(coalition) - coalition[feature_idx])
            )
            table[(feature_idx, *satisfied)] += (
                weight * payoff if coalition[feature_idx] else -weight * payoff
            )
    return table


def expected_margin(model: CreditModel) -> float:
    """Return the SHAP base value in log-odds: the intercept plus each tree's cover-weighted mean leaf value."""
    leaves = _all_leaves(model)
    return model.intercept + sum(
        value * prod(condition.share for condition in path.values())
        for value, path in leaves
    )


def shapley_values(model: CreditModel, features: Sequence[str], z_col: str) -> Column:
    """Return an array column of log-odds contributions. ``z_col`` holds the preprocessed ``features`` in order."""
    num_features = len(features)
    # The UDF closure captures only built-in types and NumPy arrays, so executors don't need this package installed.
    lookups = [
        (
            [
                (features.index(feature), condition.low, condition.high)
                for feature, condition in path.items()
            ],
            _shapley_table(
                value, [condition.share for condition in path.values()]
            ).reshape(len(path), -1),
        )
        for value, path in _all_leaves(model)
        if path
    ]

    @arrow_udf("array<double>")
    def compute_contributions(batch: pa.Array) -> pa.Array:
        inputs = np.ascontiguousarray(
            batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_features).T
        )
        totals = np.zeros_like(inputs)
        for conditions, table in lookups:
            bitmask = 0
            for feature_no, low, high in conditions:
                bitmask = 2 * bitmask + (
                    (inputs[feature_no] >= low) & (inputs[feature_no] < high)
                )
            for (feature_no, _, _), values in zip(conditions, table, strict=True):
                totals[feature_no] += values[bitmask]
        return pa.ListArray.from_arrays(
            np.arange(0, totals.size + 1, num_features, dtype=np.int32),
            totals.T.ravel(),
        )

    return compute_contributions(z_col)
