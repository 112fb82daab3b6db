"""Tests for partitioning and skew handling in the lookback aggregation, using synthetic clickstream data."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from riskmart.months import add_months
from riskmart.operators import lookback
from riskmart.scratch import checkpoint
from riskmart.sources.schemas import CLICK_MEASURES
from tests.builders import month, table


def make_clickstream(spark, row_count: int, customer_expr: str):
    return spark.range(row_count).selectExpr(
        f"{customer_expr} AS customer_id",
        "add_months(DATE '2024-01-01', int(id % 5)) AS snapshot_date",
        *[f"int(nullif(id % 7, 3)) AS {measure}" for measure in CLICK_MEASURES],
    )


def max_partition_size(df) -> int:
    return max(
        count
        for _, count in checkpoint(df).groupBy(spark_partition_id()).count().collect()
    )


def test_partition_size_is_bounded_regardless_of_shuffle_partitions(
    spark, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(lookback, "_ROWS_PER_TASK", 4000)
    for row_count in (20_000, 100_000):
        assert (
            max_partition_size(
                lookback.compute_lookback_means(
                    make_clickstream(spark, row_count, "string(id)")
                )
            )
            < 5 * 4000
        )


@pytest.mark.parametrize(
    "applied",
    [None, [("busy", 3), ("1", 3), ("1", 3), ("2", 12), ("new", 3), (None, 3)]],
)
def test_means_are_exact_for_hot_and_regular_keys(spark, monkeypatch, applied):
    monkeypatch.setattr(lookback, "_ROWS_PER_TASK", 6000)
    monkeypatch.setattr(lookback, "_SAMPLED_SHARE", 0.02)
    clicks = make_clickstream(
        spark, 30_000, "IF(id % 3 = 0, 'busy', string(nullif(id % 101, 0)))"
    )
    assert lookback._estimate_size_and_skew(clicks)[1] == ["busy"]
    values_by_key = defaultdict(list)
    for customer_id, snapshot_date, value in clicks.select(
        "customer_id", "snapshot_date", "fe_1"
    ).collect():
        for offset in (1, 2, 3) if customer_id else ():
            values_by_key[customer_id, add_months(snapshot_date, offset)].append(value)
    expected = [
        (
            *key,
            sum(filter(None, values)) / (len(values) - values.count(None)),
            len(values),
        )
        for key, values in values_by_key.items()
        if not applied or key[0] == "busy" or key == ("1", month(3))
    ]
    schema = "customer_id string, snapshot_date date"
    applications = applied and table(
        spark, schema, [(customer_id, month(m)) for customer_id, m in applied]
    )
    means = lookback.compute_lookback_means(clicks, applications=applications)
    assert sorted(
        means.select(
            *lookback.LOOKBACK_KEY, "fe_1", "clickstream_months_used"
        ).collect()
    ) == sorted(expected)
