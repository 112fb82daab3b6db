"""Clean raw text into typed silver rows. All transformations are narrow: they support streaming and never shuffle."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskmart.functions import arrears, parsing
from riskmart.functions.literals import alias_expressions, quoted
from riskmart.sources.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS, Source

# Valid ranges (inclusive). Out-of-range values are treated as missing.
AGE_RANGE = (18, 100)
FINANCIAL_RANGES = {
    "num_bank_accounts": (0, 10),
    "num_credit_card": (0, 10),
    "interest_rate": (0, 40),
    "num_of_delayed_payment": (0, 30),
    "num_credit_inquiries": (0, 30),
    "total_emi_per_month": (0, 2000),
}

# Placeholders that the source feeds use for an unknown category.
OCCUPATION_PLACEHOLDER = r"\A_+\z"
BEHAVIOUR_PLACEHOLDER = r"\A!@9#%8\z"


def filter_valid_month_rows(raw: DataFrame) -> DataFrame:
    """Keep rows whose ``snapshot_date`` is a valid month start and cast it to a date. Other columns are unchanged."""
    valid_rows = raw.filter(parsing.is_month_start("snapshot_date"))
    return _replace_columns(
        valid_rows, {"snapshot_date": "try_cast(snapshot_date AS date)"}
    )


def filter_invalid_month_rows(raw: DataFrame) -> DataFrame:
    """Return the rows rejected by ``filter_valid_month_rows``, with ``snapshot_date`` set to null."""
    invalid_rows = raw.filter(f"{parsing.is_month_start('snapshot_date')} IS NOT TRUE")
    return _replace_columns(invalid_rows, {"snapshot_date": "date(NULL)"})


def enforce_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the listed string columns, setting unparseable values to null. Other columns pass through.

    As a fast path, one check per row validates all its integer columns. Rows that fail it are checked value by value.
    """
    exprs = {
        name: parsing.safe_cast(quoted(name), dtype)
        for name, dtype in column_types.items()
    }
    int_cols = {
        name: quoted(name) for name, dtype in column_types.items() if dtype == "int"
    }
    if len(int_cols) < 2:
        return _replace_columns(df, exprs)
    for name, quoted_name in int_cols.items():
        exprs[name] = (
            f"IF(_has_bare_ints, {parsing.parse_bare_number(quoted_name, 'int')}, {exprs[name]})"
        )
    flagged = df.selectExpr(
        "*", f"{parsing.all_bare_ints(list(int_cols.values()))} AS _has_bare_ints"
    )
    return _replace_columns(flagged, exprs).drop("_has_bare_ints")


def clean_loans(bronze: DataFrame) -> DataFrame:
    """Cast the loan ledger columns and derive months on book, missed instalments and days past due.

    Missing or unparseable numbers default to 0, so a row without an instalment number looks like an origination.
    """
    exprs = {
        name: parsing.safe_cast(name, dtype) for name, dtype in LOANS.fields.items()
    }
    numeric_exprs = {
        name: f"coalesce({exprs[name]}, 0)"
        for name, dtype in LOANS.fields.items()
        if dtype in ("int", "double")
    }
    raw_amounts = {"overdue_text": "overdue_amt", "due_text": "due_amt"}
    return (
        bronze.selectExpr(
            *alias_expressions(exprs | numeric_exprs | raw_amounts), "snapshot_date"
        )
        .selectExpr(
            *exprs,
            "snapshot_date",
            "installment_num AS mob",
            f"{arrears.installments_missed('overdue_amt', 'due_amt', *raw_amounts)} AS installments_missed",
        )
        .selectExpr(
            "*",
            f"{arrears.first_missed_date('snapshot_date', 'installments_missed')} AS first_missed_date",
        )
        .selectExpr(
            "*",
            f"{arrears.days_past_due('snapshot_date', 'first_missed_date', 'overdue_amt')} AS dpd",
        )
    )


def valid_age_expr(text: str) -> str:
    """Return SQL that parses an age from text, yielding null if it is missing or out of range."""
    return parsing.null_if_out_of_range(parsing.extract_digits(text), *AGE_RANGE)


def clean_attributes(bronze: DataFrame) -> DataFrame:
    """Null out invalid ages and replace the unknown-occupation placeholder. Identifiers pass through."""
    exprs = {name: parsing.blank_to_null(name) for name in ATTRIBUTES.fields}
    exprs["age"] = valid_age_expr("age")
    exprs["occupation"] = parsing.replace_placeholder(
        exprs["occupation"], OCCUPATION_PLACEHOLDER
    )
    return bronze.selectExpr(*alias_expressions(exprs), "snapshot_date")


def parse_financial_numbers(
    bronze: DataFrame, strict: bool = True
) -> tuple[DataFrame, dict[str, str]]:
    """Return ``bronze`` with parsed helper columns, and SQL for each numeric field, range-checked if ``strict``.

    Extraction, casting and range checks are separate projections, so each is evaluated only once per value.
    """
    numeric_types = {
        name: dtype
        for name, dtype in FINANCIALS.fields.items()
        if dtype != "string" and name != "credit_history_age"
    }
    extract_exprs = {
        f"found_{name}": parsing.extract_number_text(name, dtype)
        for name, dtype in numeric_types.items()
    }
    cast_exprs = {
        f"parsed_{name}": parsing.parse_bare_number(f"found_{name}", dtype)
        for name, dtype in numeric_types.items()
    }
    numeric_exprs = {name: f"parsed_{name}" for name in numeric_types}
    if strict:
        numeric_exprs |= {
            name: parsing.null_if_out_of_range(numeric_exprs[name], *bounds)
            for name, bounds in FINANCIAL_RANGES.items()
        }
    return (
        bronze.selectExpr("*", *alias_expressions(extract_exprs)).selectExpr(
            "*", *alias_expressions(cast_exprs)
        ),
        numeric_exprs,
    )


def clean_financials(bronze: DataFrame, strict: bool = True) -> DataFrame:
    """Parse credit-profile text into numeric and categorical columns.

    Strict mode nulls out outliers and derives the loan count from ``type_of_loan``, which is more reliable
    than the source count. ``strict=False`` keeps the source values for both.
    """
    parsed, numeric_exprs = parse_financial_numbers(bronze, strict)
    exprs = {
        name: parsing.blank_to_null(name) for name in FINANCIALS.fields
    } | numeric_exprs
    exprs["credit_history_age"] = parsing.parse_years_and_months("credit_history_age")
    exprs["payment_behaviour"] = parsing.replace_placeholder(
        exprs["payment_behaviour"], BEHAVIOUR_PLACEHOLDER
    )
    if strict:
        exprs["num_of_loan"] = parsing.count_list_items("type_of_loan")
    return parsed.selectExpr(*alias_expressions(exprs), "snapshot_date")


def clean_clickstream(bronze: DataFrame) -> DataFrame:
    """Cast the twenty clickstream features to integers. Missing values are not imputed."""
    return enforce_schema(bronze, CLICKSTREAM.fields).selectExpr(
        *CLICKSTREAM.silver_columns
    )


_CLEANERS = {
    LOANS: clean_loans,
    ATTRIBUTES: clean_attributes,
    FINANCIALS: clean_financials,
    CLICKSTREAM: clean_clickstream,
}


def clean(source: Source, bronze: DataFrame) -> DataFrame:
    """Apply the cleaner for ``source``, producing one silver row per bronze row."""
    return _CLEANERS[source](bronze)


def _replace_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *alias_expressions({name: quoted(name) for name in df.columns} | dict(exprs))
    )
