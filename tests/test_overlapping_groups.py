"""Tests for statistics over overlapping groups, using synthetic values."""

from fractions import Fraction

import pytest
from pyspark.sql.functions import explode

from riskmart.models.preprocessing import exact_statistics


def test_overlapping_group_statistics_match_exploded_groups(spark):
    df = spark.range(6000).selectExpr(
        "slice(array(0, 1, 2), 1, int(id % 4)) AS pool",
        "IF(id % 50 = 1, NULL, sqrt(id) + id % 4) AS value",
        "id % 3 + 1 AS copies",
    )
    overlapping_stats = exact_statistics(
        df, ["pool"], [Fraction(1, 3)], overlapping=True
    ).collect()
    exploded_stats = exact_statistics(
        df.withColumn("pool", explode("pool")), ["pool"], [Fraction(1, 3)]
    ).collect()
    assert len(overlapping_stats) == 3
    for actual, expected in zip(
        sorted(overlapping_stats), sorted(exploded_stats), strict=True
    ):
        assert actual[:-1] == pytest.approx(expected[:-1], rel=1e-12)
        assert actual.further_quantiles == expected.further_quantiles
