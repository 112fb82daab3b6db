import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from riskmart.monitoring.performance import join_scores_to_labels
from riskmart.months import month_range
from riskmart.operators import features
from riskmart.operators.accuracy import (
    compute_discrimination,
    compute_approx_discrimination,
)
from riskmart.operators.calibration import build_approx_calibration_table
from riskmart.operators.cleaning import clean, filter_valid_month_rows
from riskmart.operators.features import (
    BASE_FEATURE_COLUMNS,
    FEATURE_COLUMNS,
    base_features,
    build_weighted_feature_store,
    feature_store,
)
from riskmart.operators.joins import broadcast_if_small
from riskmart.operators.labels import aggregate_duplicate_labels
from riskmart.operators.training_set import SplitBounds, profile_cohorts, training_set
from riskmart.scratch import checkpoint
from riskmart.sources.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS, SOURCES
from tests.builders import (
    collect_multiset,
    make_source_df,
    month,
    get_physical_plan,
    table,
)

MAY = {"snapshot_date": "2024-05-01"}


@pytest.fixture(scope="module")
def silver(spark):
    applicants = [
        MAY | {"customer_id": name} for name in ("active", "quiet", "twice", None)
    ]
    clicks = {
        "2024-01-01": "99",
        "2024-02-01": "10",
        "2024-03-01": None,
        "2024-04-01": "20",
        "2024-05-01": "99",
    }
    rows = {
        LOANS: [
            row | {"loan_id": str(row["customer_id"])}
            for row in [*applicants, MAY | {"customer_id": "Active"}]
        ],
        ATTRIBUTES: [
            *applicants,
            MAY | {"customer_id": "twice", "occupation": "doctor"},
        ],
        FINANCIALS: [
            row | {"monthly_inhand_salary": "0", "outstanding_debt": "5"}
            for row in applicants
        ],
        CLICKSTREAM: [
            {"customer_id": "active", "snapshot_date": day, "fe_1": value}
            for day, value in clicks.items()
        ],
    }
    return {
        source: clean(
            source, filter_valid_month_rows(make_source_df(spark, source, rows[source]))
        )
        for source in SOURCES
    }


def test_output_schemas_match_declared_columns(silver):
    for source in SOURCES:
        assert silver[source].dtypes == list(source.silver_columns.items())
    assert base_features(silver).dtypes == list(BASE_FEATURE_COLUMNS.items())
    assert feature_store(silver).dtypes == list(FEATURE_COLUMNS.items())
    assert (len(BASE_FEATURE_COLUMNS), len(FEATURE_COLUMNS)) == (49, 76)


def test_features_use_only_the_three_months_before_the_loan(silver):
    columns = (
        "loan_id",
        "fe_1",
        "fe_2",
        "clickstream_months_used",
        "has_clickstream_history",
        "debt_to_salary",
    )
    assert sorted(
        feature_store(silver).select(*columns, "occupation_doctor").collect()
    ) == [
        ("active", 15.0, 0.0, 3, True, None, 0),
        ("quiet", 0.0, 0.0, 0, False, None, 0),
        ("twice", 0.0, 0.0, 0, False, None, 0),
        ("twice", 0.0, 0.0, 0, False, None, 0),
    ]


def test_building_selected_months_matches_full_build(book):
    months = month_range(date(2024, 8, 1), date(2024, 12, 1))[::2]
    expected_df = book.features().filter(
        "snapshot_date IN ('2024-08-01', '2024-10-01', '2024-12-01')"
    )
    assert collect_multiset(
        feature_store(book.all_silver(), months)
    ) == collect_multiset(expected_df)


def test_hot_customer_in_loans_triggers_skew_join(spark, silver, configure):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    loans = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS loan_id",
        "IF(id % 3 = 0, 'active', string(id)) AS customer_id",
        "DATE '2024-05-01' AS snapshot_date",
        "0 AS mob",
    )
    features_df = feature_store(silver | {LOANS: checkpoint(loans)}).select(
        "loan_id", "fe_1"
    )
    assert len(features_df.collect()) == 20_000
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[key_hash", get_physical_plan(features_df)
    )
    (broadcast_join,) = re.findall(
        r"Broadcast\w*Join .*", get_physical_plan(features_df)
    )
    assert "filter_word" in broadcast_join


@pytest.mark.parametrize(
    "hot_source", [ATTRIBUTES, FINANCIALS], ids=lambda source: source.subject
)
def test_hot_customer_in_profiles_is_split_in_every_join(
    silver, configure, monkeypatch, hot_source
):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")

    def make_large_source_df(source):
        customer_expr = f"IF(id % 3 = 0 AND ({source == hot_source} OR id = 0), 'hot', string(id)) AS customer_id"
        base_df = (
            silver[source]
            .filter("snapshot_date >= DATE '2024-04-01'")
            .drop("customer_id")
        )
        values = [
            lit(value).cast(dtype).alias(name)
            for value, (name, dtype) in zip(base_df.first(), base_df.dtypes)
        ]
        df = base_df.sparkSession.range(0, 60_000, numPartitions=16).select(
            expr(customer_expr), *values, "id"
        )
        return df.withColumns(
            {name: F.hash("id") for name in {"age", "interest_rate"} & {*df.columns}}
        ).drop("id")

    joins = []
    join_fn = features.join_splitting_hot_keys
    monkeypatch.setattr(
        features,
        "join_splitting_hot_keys",
        lambda *args: joins.append(join_fn(*args)) or joins[-1],
    )
    feature_store(
        {source: checkpoint(make_large_source_df(source)) for source in SOURCES}
    )
    assert len(joins) == 3
    for joined in joins:
        partition_sizes = [
            count
            for _, count in checkpoint(joined)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 20_000 / 3


def test_many_to_many_join_on_hot_loan_id_avoids_row_explosion(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS loan_id", "int(id % 2) AS label"
    )
    labels = aggregate_duplicate_labels(
        df.selectExpr("*", "DATE '2024-07-01' AS snapshot_date")
    )
    loans = df.selectExpr(
        "loan_id",
        "DATE '2024-01-01' AS snapshot_date",
        "true AS has_clickstream_history",
        "'live' AS model_version",
        "0.5D AS score",
    )
    pair_count = 100_000**2 + 200_000
    assert profile_cohorts(training_set(loans, labels, month(9))).collect() == [
        (month(1), pair_count, 0.5, 1.0)
    ]
    assert compute_discrimination(
        join_scores_to_labels(loans, labels), []
    ).collect() == [(pair_count, pair_count // 2, 0.5, 0.0, 0.0)]
    assert compute_approx_discrimination(
        join_scores_to_labels(loans, labels), []
    ).collect() == [(pair_count, pair_count // 2, 0.5, 0.0, 0.0)]
    deciles = build_approx_calibration_table(
        join_scores_to_labels(loans, labels), ["model_version"]
    ).filter("n > 0")
    assert deciles.collect() == [("live", 1, pair_count, 0.5, pair_count, 0.5, 0.5)]


def test_duplicate_source_rows_are_weighted_without_row_explosion(silver):
    explode_expr = expr("explode(sequence(1, 1000))")
    duplicated = {
        source: df.withColumn("n", explode_expr).drop("n")
        for source, df in silver.items()
    }
    weighted_df = build_weighted_feature_store(
        duplicated | {CLICKSTREAM: silver[CLICKSTREAM]}
    )
    assert collect_multiset(weighted_df) == collect_multiset(
        feature_store(silver).selectExpr("*", "1000000000L AS copies")
    )


def test_lookup_is_broadcast_only_within_row_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(100)
    assert "BroadcastHashJoin" in get_physical_plan(
        df.join(broadcast_if_small(spark.range(10), row_limit=10), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        df.join(broadcast_if_small(spark.range(11), row_limit=10), "id")
    )


def test_split_bounds():
    assert SplitBounds.for_run(month(9)) == SplitBounds(
        month(9), month(1), month(2), month(3)
    )
    assert SplitBounds.for_run(month(12), test_months=2, val_months=2) == SplitBounds(
        month(12), *map(month, (2, 3, 5))
    )


def test_training_set_excludes_future_labels_and_unseasoned_loans(spark):
    start_months = {"old": 1, "val": 2, "test": 3, "young": 4, "late": 1, None: 1}
    label_months = [
        ("old", 7),
        ("old", 8),
        ("val", 8),
        ("test", 9),
        ("young", 9),
        ("late", 10),
        (None, 7),
    ]
    loans = table(
        spark,
        "loan_id string, snapshot_date date",
        [(loan, month(m)) for loan, m in start_months.items()],
    )
    labels = table(
        spark,
        "loan_id string, snapshot_date date, label int",
        [(loan, month(m), 1) for loan, m in label_months],
    )
    assert sorted(
        training_set(loans, labels, month(9)).select("loan_id", "split_name").collect()
    ) == [
        ("old", "train"),
        ("old", "train"),
        ("test", "test"),
        ("val", "val"),
    ]
