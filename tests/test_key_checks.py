"""Tests for key constraint checks, using synthetic rows."""

from riskmart.operators import quality
from tests.builders import table


def test_only_rows_with_duplicate_keys_are_compared(spark, monkeypatch):
    invalid_rows = [
        ("same", 1),
        ("same", 1),
        ("same", 1),
        ("differs", 1),
        ("differs", None),
        (None, 1),
        (None, 2),
    ]
    loans = table(
        spark,
        "loan_id string, amount int",
        [*invalid_rows, *((str(i), i) for i in range(2000))],
    )
    collapse_inputs = []
    collapse_fn = quality.collapse
    monkeypatch.setattr(
        quality, "collapse", lambda df: collapse_inputs.append(df) or collapse_fn(df)
    )

    assert sorted(quality.check_key_constraints(loans, ["loan_id"]).collect()) == [
        ("key_consistent", 2007, 1, False),
        ("key_filled", 2007, 2, False),
        ("key_unique", 2007, 3, False),
    ]
    assert [df.count() for df in collapse_inputs if "amount" in df.columns] == [5]
