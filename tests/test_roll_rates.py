from riskmart.operators.curves import compute_roll_rates
from tests.builders import month, get_physical_plan, table

LEDGER_SCHEMA = "loan_id string, snapshot_date date, dpd int"


def test_roll_rates_use_worst_dpd_band_and_only_consecutive_months(spark):
    histories = {
        "worsens": [(0, 29), (1, 30), (1, 0), (2, 59), (2, 400)],
        "Worsens": [(0, None), (1, -30)],
        "cures": [(1, 30), (2, None)],
        "skips a month": [(0, 60), (2, 89)],
        None: [(0, 90), (1, 90)],
    }
    rows = [
        (loan_id, month(m), dpd)
        for loan_id, history in histories.items()
        for m, dpd in history
    ]
    expected = {
        (month(0), 0, 0, 1, 0.5),
        (month(0), 0, 30, 1, 0.5),
        (month(0), 60, None, 1, None),
        (month(1), 0, None, 1, None),
        (month(1), 30, 0, 1, 0.5),
        (month(1), 30, 90, 1, 0.5),
        (month(2), 0, None, 1, None),
        (month(2), 60, None, 1, None),
        (month(2), 90, None, 1, None),
    }
    for ledger in (rows, rows[::-1] * 3):
        assert (
            set(compute_roll_rates(table(spark, LEDGER_SCHEMA, ledger)).collect())
            == expected
        )
    assert compute_roll_rates(table(spark, LEDGER_SCHEMA, [])).collect() == []


def test_hot_loan_is_partially_aggregated_before_single_shuffle_by_loan_id(spark):
    ledger = spark.range(1_000_000).selectExpr(
        "IF(id < 0, NULL, 'hot') AS loan_id",
        "add_months(DATE '2024-01-01', id % 2) AS snapshot_date",
        "id % 61 AS dpd",
    )
    roll_rates = compute_roll_rates(ledger)
    assert set(roll_rates.collect()) == {
        (month(1), 60, 60, 1, 1.0),
        (month(2), 60, None, 1, None),
    }
    assert get_physical_plan(roll_rates).count(
        "Exchange hashpartitioning(loan_id"
    ) == 1 and "partial_collect_set" in get_physical_plan(roll_rates)
