from dataclasses import replace
from itertools import permutations, product

import pytest
from pyspark.sql.functions import col

from riskmart.models.explanation import Explanation, get_top_inputs
from riskmart.models.model import BOOSTED, LOGISTIC, CreditModel, ModelInput, TreeNode
from riskmart.models.scoring import score_with_model
from tests.builders import month, plain_input, get_physical_plan, table

FEATURES = ("a", "b", "c", "unused")

# The first tree splits twice on "a" along one path, and the second is a single leaf.
BOOSTED_MODEL = CreditModel(
    "forest",
    BOOSTED,
    -1.0,
    tuple(map(plain_input, FEATURES)),
    (
        TreeNode(0, 0, 100.0, "a", 1.0, 1, 2),
        TreeNode(0, 1, 60.0, "b", 1.0, 3, 4),
        TreeNode(0, 2, 40.0, "c", 1.0, 5, 6),
        TreeNode(0, 3, 45.0, "c", 2.0, 7, 8),
        TreeNode(0, 4, 15.0, leaf_value=0.7),
        TreeNode(0, 5, 10.0, leaf_value=-0.2),
        TreeNode(0, 6, 30.0, "a", 2.0, 9, 10),
        TreeNode(0, 7, 40.0, leaf_value=-0.9),
        TreeNode(0, 8, 5.0, leaf_value=0.4),
        TreeNode(0, 9, 21.0, leaf_value=0.1),
        TreeNode(0, 10, 9.0, leaf_value=1.6),
        TreeNode(1, 0, 100.0, leaf_value=0.25),
    ),
)


def expected_tree_output(tree, row, coalition, node_no=0):
    node = tree[node_no]
    if node.is_leaf:
        return node.leaf_value
    if node.feature in coalition:
        return expected_tree_output(
            tree,
            row,
            coalition,
            node.left_no if row[node.feature] < node.threshold else node.right_no,
        )
    children = (node.left_no, node.right_no)
    return (
        sum(
            tree[child].cover * expected_tree_output(tree, row, coalition, child)
            for child in children
        )
        / node.cover
    )


def test_shapley_values_equal_mean_marginal_contribution_over_permutations(spark):
    features_df = table(
        spark,
        "a int, b int, c int, unused int",
        product(range(3), range(2), range(3), [5]),
    )
    feature_orders = list(permutations(FEATURES))
    for row in Explanation.of(features_df, BOOSTED_MODEL).rows.collect():

        def compute_margin(coalition, row=row):
            return BOOSTED_MODEL.intercept + sum(
                expected_tree_output(tree, row, coalition)
                for tree in BOOSTED_MODEL.trees
            )

        contribution_totals = [
            sum(
                compute_margin(order[: order.index(feature) + 1])
                - compute_margin(order[: order.index(feature)])
                for order in feature_orders
            )
            for feature in FEATURES
        ]
        assert row.contributions == pytest.approx(
            [total / len(feature_orders) for total in contribution_totals]
        )
        assert (row.base_value, row.margin) == pytest.approx(
            (compute_margin(()), compute_margin(FEATURES))
        )


def test_scoring_plan_has_no_python_udf_or_shuffle(spark):
    features_df = spark.range(3).selectExpr(
        *[f"id AS {feature}" for feature in FEATURES]
    )
    assert not any(
        operator in get_physical_plan(score_with_model(features_df, BOOSTED_MODEL))
        for operator in ("Python", "Exchange")
    )


def test_missing_value_is_imputed_and_not_capped(spark):
    model = CreditModel(
        "line", LOGISTIC, 1.0, (ModelInput("a", True, 0.0, 10.0, 4.0, 2.0, 2.0, 3.0),)
    )
    scored_df = score_with_model(
        table(spark, "a double", [(-5.0,), (None,), (99.0,)]), model
    )
    assert [row.margin for row in scored_df.collect()] == [-2.0, 4.0, 13.0]


@pytest.fixture(scope="module")
def linear(spark):
    weights = {"a": 1.0, "b": 1.0, "c": -2.0, "constant": 5.0}
    model = CreditModel(
        "line", LOGISTIC, 0.5, tuple(plain_input(*item) for item in weights.items())
    )
    rows = [
        (month(1), 3, 3, 0, 0.1),
        (month(1), 0, 0, 3, 0.1),
        (month(2), 0, 0, 3, 0.1),
    ]
    return Explanation.of(
        table(spark, "snapshot_date date, a int, b int, c int, constant double", rows),
        model,
    )


def test_importance_breaks_ties_by_name_and_is_zero_for_constant_feature(linear):
    columns = (
        "feature",
        "mean_abs_contribution",
        "cumulative_share",
        "higher_value_raises_risk",
    )
    assert linear.importance().orderBy("driver_rank").select(*columns).collect() == [
        ("c", 8 / 3, 0.5, False),
        ("a", 4 / 3, 0.75, True),
        ("b", 4 / 3, 1.0, True),
        ("constant", 0.0, 1.0, False),
    ]


def test_top_reasons_include_only_features_that_increase_risk(linear):
    assert linear.top_reasons([], 3).collect() == [
        (1, "c", 0.0, 4.0),
        (2, "a", 3.0, 2.0),
        (3, "b", 3.0, 2.0),
    ]


def test_raises_when_additivity_check_fails(linear):
    perturbed = replace(
        linear, rows=linear.rows.withColumn("margin", col("margin") + 1e-5)
    )
    assert not perturbed.additivity([]).first().passed
    with pytest.raises(Exception, match="do not add up"):
        perturbed.checked().importance().collect()


def test_reports_are_empty_without_model(spark):
    explanation = Explanation.of(
        table(spark, "snapshot_date date, age int", [(month(1), 30)]), None
    )
    assert get_top_inputs(explanation.importance(), 15).collect() == []
    assert (
        explanation.group_importance().collect()
        == explanation.per_input([]).collect()
        == []
    )
