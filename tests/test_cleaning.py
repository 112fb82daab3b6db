"""Tests for parsing and arrears calculations. The malformed input values are synthetic."""

from datetime import date

import pytest

from riskmart.functions import parsing
from riskmart.functions.literals import literal
from riskmart.operators import cleaning
from riskmart.operators.labels import LabelRule, build_label_store
from riskmart.sources.schemas import ATTRIBUTES, FINANCIALS, LOANS
from tests.awkward_book import MALFORMED_MONTHS
from tests.builders import make_source_df, table


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "legacy"])
def both_cast_modes(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


PARSING_CASES = [
    (
        parsing.plain_int("text"),
        {
            "12.7": 12,
            "-3.9": -3,
            " 64 ": 64,
            "+5": 5,
            "5.": 5,
            ".5": 0,
            "-.5": 0,
            "007": 7,
        },
    ),
    (
        parsing.plain_int("text"),
        {"2147483647.9": 2**31 - 1, "2147483648": None, "0.99999999999999999999": 0},
    ),
    (
        parsing.plain_int("text"),
        dict.fromkeys(
            [None, "", ".", "-", "1e3", "\t7", "7\n", "1,5", "1.2.3", "４２"]
        ),
    ),
    (parsing.plain_double("text"), {" -1.5": -1.5, ".25": 0.25, "1" + "0" * 30: 1e30}),
    (
        parsing.plain_double("text"),
        dict.fromkeys(["NaN", "Infinity", "1e3", "1d", "9" * 400, "-" + "9" * 400]),
    ),
    (
        parsing.iso_date("text"),
        {
            "2024-02-29": date(2024, 2, 29),
            "2023-02-29": None,
            "2024-2-1": None,
            "2024": None,
        },
    ),
    (
        parsing.parse_dirty_number("text", "double"),
        {"1200.5_": 1200.5, "~ -3": -3.0, "48,250.00": 48.0, "__7_": 7.0},
    ),
    (
        parsing.parse_dirty_number("text", "double"),
        dict.fromkeys([None, "_", "__10000__", "____", "9" * 400]),
    ),
    (
        parsing.parse_dirty_number("text", "int"),
        {"-7.9_": -7, "x2y3": 2, "99999999999": None},
    ),
    (
        cleaning.valid_age_expr("text"),
        {
            "41_": 41,
            "-35": 35,
            "29.9": 29,
            "17": None,
            "18": 18,
            "100": 100,
            "101": None,
        },
    ),
    (
        parsing.count_list_items("text"),
        {None: 0, "  ": 0, "A": 1, "A and B": 2, "A, B, and C": 3, "A,": 2, "Land": 1},
    ),
    (
        parsing.parse_years_and_months("text"),
        {"10 Years and 6 Months": 10.5, "10 Years": None, "3 years and 4 months": None},
    ),
]


@pytest.mark.parametrize(
    ("expression", "wanted"), PARSING_CASES, ids=range(len(PARSING_CASES))
)
def test_parsers_return_expected_values(spark, expression, wanted):
    input_df = table(spark, "text string", [(text,) for text in wanted]).repartition(1)
    assert dict(input_df.selectExpr("text", expression).collect()) == wanted


def test_sql_literals_round_trip(spark):
    values = [
        None,
        True,
        -3,
        0.1 + 0.2,
        5e-324,
        -1e300,
        float("-inf"),
        "it's a \\ ${x}",
        date(2024, 2, 29),
        [1.5, 2.0],
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_month_filters_split_rows_into_valid_and_invalid(spark):
    months = ["2024-01-01", "1999-12-01", "01/01/2024", "0000-01-01", *MALFORMED_MONTHS]
    raw_df = make_source_df(
        spark, ATTRIBUTES, [{"snapshot_date": text} for text in months]
    )
    assert [
        row.snapshot_date for row in cleaning.filter_valid_month_rows(raw_df).collect()
    ] == [date(2024, 1, 1), date(1999, 12, 1)]
    assert cleaning.filter_invalid_month_rows(raw_df).count() == len(months) - 2


ARREARS_CASES = [
    ("2023-07-01", "1000", "1500", 2, 61, 1),
    ("2024-03-01", "1000", "1000", 1, 29, 0),
    ("2024-05-01", "1000", "0.01", 1, 30, 1),
    ("2024-01-01", "100.10", "300.30", 3, 92, 1),
    ("2024-01-01", "100.10", "300.300000001", 4, 122, 1),
    ("2024-01-01", "0.1", "0.3", 3, 92, 1),
    ("2024-01-01", "100", "-150", -1, 0, 0),
    ("2024-01-01", "0", "500", 0, None, 0),
    ("2024-01-01", "N/A", "500", 0, None, 0),
    ("2024-01-01", "100", None, 0, 0, 0),
    ("2024-01-01", "1" + "0" * 25, "15" + "0" * 24, 2, 61, 1),
    ("2024-01-01", "1", "2000000000", 2_000_000_000, None, 0),
    ("2024-01-01", "0.01", "9" * 30, 0, None, 0),
]


def test_derives_days_past_due_and_labels_from_arrears(spark):
    rows = [
        dict(
            loan_id=f"{i:02}",
            installment_num="6.0",
            snapshot_date=snapshot_date,
            due_amt=due_amt,
            overdue_amt=overdue_amt,
        )
        for i, (snapshot_date, due_amt, overdue_amt, *_) in enumerate(ARREARS_CASES)
    ]
    loans = cleaning.clean_loans(
        cleaning.filter_valid_month_rows(
            make_source_df(spark, LOANS, rows).repartition(1)
        )
    ).orderBy("loan_id")
    assert loans.select("installments_missed", "dpd").collect() == [
        case[3:5] for case in ARREARS_CASES
    ]
    assert [row.label for row in build_label_store(loans).collect()] == [
        case[5] for case in ARREARS_CASES
    ]


def test_label_rule_is_configurable(spark):
    rows = [
        {"installment_num": installment, "due_amt": "10", "overdue_amt": "20"}
        for installment in ("3", "6", None)
    ]
    loans = cleaning.clean_loans(
        cleaning.filter_valid_month_rows(make_source_df(spark, LOANS, rows))
    )
    assert build_label_store(loans, LabelRule(90, 3)).select(
        "label", "label_def"
    ).collect() == [(0, "90dpd_3mob")]
    assert build_label_store(loans, LabelRule(60, 0)).select(
        "label", "label_def"
    ).collect() == [(1, "60dpd_0mob")]


def test_non_strict_financials_keep_outliers_and_source_loan_count(spark):
    row = {
        "interest_rate": "41",
        "num_of_loan": "-100_",
        "type_of_loan": "A and B",
        "payment_behaviour": "!@9#%8",
    }
    bronze_df = cleaning.filter_valid_month_rows(
        make_source_df(spark, FINANCIALS, [row])
    )
    columns = ("interest_rate", "num_of_loan", "payment_behaviour")
    assert cleaning.clean_financials(bronze_df).select(*columns).first() == (
        None,
        2,
        "Unknown",
    )
    assert cleaning.clean_financials(bronze_df, strict=False).select(
        *columns
    ).first() == (41, -100, "Unknown")
