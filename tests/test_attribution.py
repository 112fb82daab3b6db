from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from riskmart.errors import DataCheckError
from riskmart.models.champions import Champions
from riskmart.models.model import BOOSTED, LOGISTIC, CreditModel, TreeNode
from riskmart.monitoring.attribution import (
    SHIFT_COLUMNS,
    validate_shifts,
    compute_score_shifts,
)
from riskmart.monitoring.drift import DriftMonitor
from tests.builders import month, plain_input, table

WEIGHTS = {"fe_2": 7.0, "fe_1": -1.0, "age": 2.0}
LINEAR_MODEL = CreditModel(
    "line",
    LOGISTIC,
    0.5,
    tuple(plain_input(*item) for item in WEIGHTS.items()),
    train_date=month(7),
)
STUMP_MODEL = CreditModel(
    "stump",
    BOOSTED,
    -1.0,
    tuple(map(plain_input, WEIGHTS)),
    (
        TreeNode(0, 0, 4.0, "fe_1", 1.0, 1, 2),
        TreeNode(0, 1, 3.0, leaf_value=-1.0),
        TreeNode(0, 2, 1.0, leaf_value=2.0),
    ),
    train_date=month(8),
)


def shifts_under(spark, promotions):
    """Compute score shifts for the given promotions. The training set is 3 copies of loan a and 1 of loan b (mean age 2)."""
    features = table(
        spark,
        "loan_id string, snapshot_date date, age int, fe_1 double, fe_2 double",
        [
            ("a", month(1), 1, 0.0, 0.1),
            ("b", month(1), 5, 0.0, 0.1),
            ("c", month(8), 9, 1.0, 0.1),
        ]
        + [(None, month(7), 3, 2.0, 0.1)] * 3,
    )
    label_rows = [("a", month(7), 0, 3), ("b", month(7), 1, 1)]
    labels = table(
        spark,
        "loan_id string, snapshot_date date, label int, copies bigint",
        label_rows,
    )
    return compute_score_shifts(
        DriftMonitor.of(features, labels, Champions(promotions))
    )


@pytest.fixture(scope="module")
def shifts(spark):
    return shifts_under(spark, {month(7): LINEAR_MODEL, month(8): STUMP_MODEL})


def test_shifts_use_monthly_champion_and_break_ties_by_name(shifts):
    assert shifts.dtypes == list(SHIFT_COLUMNS.items())
    assert shifts.orderBy("snapshot_date", "shift_rank").collect() == [
        (month(7), "age", "line", 4, 3, 2.0, 0.0, 1),
        (month(7), "fe_1", "line", 4, 3, -2.0, 0.0, 2),
        (month(7), "fe_2", "line", 4, 3, 0.0, 0.0, 3),
        (month(8), "fe_1", "stump", 4, 1, 3.0, 3.0, 1),
        (month(8), "age", "stump", 4, 1, 0.0, 3.0, 2),
        (month(8), "fe_2", "stump", 4, 1, 0.0, 3.0, 3),
    ]


def test_raises_when_shifts_do_not_sum_to_total(shifts):
    with pytest.raises(DataCheckError, match="in 2024-08-01$"):
        validate_shifts(shifts.withColumn("shift", col("shift") * 1.00001))


@pytest.mark.parametrize(
    "promotions",
    [{}, {month(7): replace(LINEAR_MODEL, train_date=month(6))}],
    ids=["none", "untrained"],
)
def test_shifts_are_empty_without_champion_or_training_rows(spark, promotions):
    result = shifts_under(spark, promotions)
    assert result.collect() == [] and result.dtypes == list(SHIFT_COLUMNS.items())
