"""Tests that numeric parsing avoids redundant expression evaluation, using synthetic dirty data."""

import pytest

from riskmart.functions import parsing
from riskmart.operators import cleaning
from riskmart.scratch import checkpoint
from riskmart.sources.schemas import FINANCIALS
from tests.builders import make_source_df, get_physical_plan, table

VALID_INT_CASES = {
    "7": 7,
    "-12": -12,
    "007": 7,
    "-0": 0,
    " 64 ": 64,
    "+5": 5,
    "12.7": 12,
    "-2147483648": -(2**31),
}
INVALID_INT_STRINGS = [
    None,
    "",
    "-",
    "1-2",
    "--3",
    "2147483648",
    "\t7",
    "7\n",
    "1e3",
    "４",
    "/",
    ":",
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_columns_are_validated_together_and_parsed_independently(
    spark, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    expected = VALID_INT_CASES | dict.fromkeys(INVALID_INT_STRINGS)
    pairs = [(a, b) for a in expected for b in expected]
    raw_df = checkpoint(
        table(
            spark,
            "no int, a string, b string",
            [(i, *pair) for i, pair in enumerate(pairs)],
        )
    )
    typed_df = cleaning.enforce_schema(raw_df, {"a": "int", "b": "int"})
    assert sorted(typed_df.collect()) == [
        (i, expected[a], expected[b]) for i, (a, b) in enumerate(pairs)
    ]
    assert get_physical_plan(typed_df).count("concat_ws") == 1


def test_financial_value_is_parsed_with_one_regexp_extract(spark):
    raw_df = checkpoint(
        make_source_df(
            spark,
            FINANCIALS,
            [{"interest_rate": text} for text in ("12_", "99", "_", "__7__")],
        )
    )
    rates = cleaning.clean_financials(raw_df).select("interest_rate")
    assert [rate for (rate,) in rates.collect()] == [12, None, None, None]
    assert get_physical_plan(rates).count("regexp_extract") == 1
