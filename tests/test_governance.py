from dataclasses import replace
from datetime import date

import pytest
from riskmart.models.champions import Champions
from riskmart.models.promotion import decide_promotion, evaluate_challengers
from riskmart.operators.features import FEATURE_COLUMNS
from riskmart.sources.local import create_local_dataframe
from riskmart.sources.schemas import PROMOTION_LOG
from tests.builders import data_files, month, make_single_feature_model, table


def make_promotion_log(spark, *entries):
    """Build a promotion log DataFrame from (line number, run date, challenger, promoted) tuples."""
    return create_local_dataframe(
        spark, [(*entry[:3], 0.8, None, entry[3]) for entry in entries], PROMOTION_LOG
    )


def test_saved_model_round_trips_and_overwrites_same_version(book, mart):
    for model in book.champions().models[:3]:
        mart.bank.save(replace(model, intercept=9.0))
        mart.bank.save(model)
        assert replace(mart.bank.load(model.model_version), training_data={}) == model
    assert mart.bank.read().count() == 3
    with pytest.raises(KeyError):
        mart.bank.load("never_saved")


def test_retry_replaces_only_its_own_decision_without_revoking_promotion(spark, mart):
    mart.bank.save(make_single_feature_model("first", month(1)))
    mart.decisions.record(
        make_promotion_log(
            spark, (1, month(1), "first", True), (2, month(2), "second", False)
        )
    )
    february_files = data_files(f"{mart.decisions.table.path}/run_date=2024-02-01")
    for _ in range(2):
        mart.decisions.record(
            make_promotion_log(
                spark, (1, month(1), "first", True), (3, month(1), "first", False)
            )
        )
    timeline = mart.decisions.timeline().select("decision_no", "promoted", "attempts")
    assert timeline.collect() == [(1, False, 2), (2, False, 1)]
    assert (
        data_files(f"{mart.decisions.table.path}/run_date=2024-02-01") == february_files
    )
    assert mart.champions().latest().model_version == "first"


def test_month_uses_champion_active_on_its_first_day(spark):
    first = make_single_feature_model("first", month(2))
    second = make_single_feature_model("second", month(3))
    champions = Champions({month(2): first, date(2024, 3, 15): second})
    months = table(spark, "snapshot_date date", [(month(m),) for m in range(1, 5)])
    assert [row.model_version for row in champions.describe(months).collect()] == [
        None,
        "first",
        "first",
        "second",
    ]
    assert (champions.before(month(2)), champions.on(month(2)), champions.latest()) == (
        None,
        first,
        second,
    )
    assert champions.live_in([month(1), month(3)]).models == [first]
    assert Champions({}).assign(months).collect() == []


@pytest.mark.parametrize(
    ("auc", "champion_auc", "promoted"),
    [(0.81, 0.8, False), (0.83, 0.8, True), (0.99, None, False)],
)
def test_promotion_requires_auc_margin_over_champion(auc, champion_auc, promoted):
    challenger = make_single_feature_model("new", month(2), auc_test=auc)
    assert (
        decide_promotion(
            challenger, make_single_feature_model("old", month(1)), champion_auc
        ).promoted
        is promoted
    )
    assert decide_promotion(challenger, None, None).promoted


def test_each_challenger_is_evaluated_against_current_champion(spark):
    on_time_rows = [
        (month(start), month(start + 6), label, 30 + label)
        for start in (2, 3)
        for label in (0, 1)
    ]
    late_rows = [(month(3), month(10), 1, 0)]
    labelled_df = table(
        spark,
        "snapshot_date date, usable_from date, label int, age int",
        on_time_rows + late_rows,
    )
    models = [
        make_single_feature_model("inverted", month(7), coefficient=-1.0),
        make_single_feature_model("right", month(8)),
        make_single_feature_model("next", month(9)),
    ]
    decisions = evaluate_challengers(labelled_df, models, Champions({}))
    assert [
        (decision.champion_before, decision.champion_test_auc, decision.promoted)
        for decision in decisions
    ] == [
        (None, None, True),
        ("inverted", 0.0, True),
        ("right", 1.0, False),
    ]


@pytest.fixture
def serving(spark, mart):
    """Register a champion effective from February and return a function that writes feature rows to the mart."""
    mart.bank.save(make_single_feature_model("live", month(2)))
    mart.decisions.record(make_promotion_log(spark, (1, month(2), "live", True)))

    def write_features(*loans):
        rows = [
            {"loan_id": loan_id, "snapshot_date": month(m), "age": 0}
            for loan_id, m in loans
        ]
        mart.features.replace(create_local_dataframe(spark, rows, FEATURE_COLUMNS))

    return write_features
