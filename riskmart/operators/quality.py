"""Data quality checks for key constraints and for values dropped during cleaning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.functions import parsing
from riskmart.functions.literals import literal, quoted
from riskmart.operators import cleaning
from riskmart.operators.copies import collapse, weighted_sum_expr
from riskmart.operators.joins import split_by_possible_match
from riskmart.operators.unions import union_by_name
from riskmart.scratch import checkpoint

_CLEANING_OUTCOMES = (
    "missing_rows",
    "placeholder_rows",
    "unreadable_rows",
    "out_of_range_rows",
    "kept_rows",
)
_MISSING, _PLACEHOLDER, _UNREADABLE, _OUT_OF_RANGE, _KEPT = range(
    len(_CLEANING_OUTCOMES)
)


def check_key_constraints(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count ``violations`` of a table's intended primary key, returning one row for each of three rules.

    ``key_filled`` counts rows with a null in the key, ``key_unique`` counts rows beyond the first per key, and
    ``key_consistent`` counts keys whose rows differ in any column. Keys are counted first, so only rows with a
    possibly duplicated key are shuffled with all their columns and compared.
    """
    key_not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in key)
    key_counts = rows.groupBy(*key).agg(F.expr(f"{weighted_sum_expr(rows)} AS copies"))
    # Keep key values only for non-null duplicates. Aggregate the rest into two rows, by whether the key has a null.
    key_exprs = [
        f"IF({key_not_null} AND copies > 1, {quoted(name)}, NULL) AS {quoted(name)}"
        for name in key
    ]
    key_summary = checkpoint(
        collapse(
            key_counts.selectExpr(*key_exprs, f"{key_not_null} AS is_filled", "copies")
        )
    )
    violation_counts = key_summary.selectExpr(
        "sum(copies) AS checked_rows",
        "sum(IF(is_filled, 0, copies)) AS key_filled",
        f"sum(IF({key_not_null}, copies - 1, 0)) AS key_unique",
    )
    possible_duplicates, _ = split_by_possible_match(
        rows.filter(key_not_null), key_summary, key
    )
    variant_counts = (
        collapse(possible_duplicates).groupBy(*key).agg(F.expr("count(1) AS variants"))
    )
    metrics = union_by_name(
        [
            violation_counts,
            variant_counts.selectExpr("count_if(variants > 1) AS key_consistent"),
        ]
    )
    totals = metrics.selectExpr(
        *[f"coalesce(sum({name}), 0) AS {name}" for name in metrics.columns]
    )
    return totals.unpivot("checked_rows", None, "rule_name", "violations").selectExpr(
        "rule_name", "checked_rows", "violations", "violations = 0 AS passed"
    )


def _cleaning_outcome_expr(
    text: str, cleaned: str, is_placeholder: str = "false"
) -> str:
    return f"""
        CASE WHEN {text} IS NULL OR {text} = '' THEN {_MISSING}
             WHEN {is_placeholder} THEN {_PLACEHOLDER}
             WHEN {cleaned} IS NOT NULL THEN {_KEPT}
             WHEN {parsing.matches(text, parsing.EMBEDDED_DIGITS)} THEN {_OUT_OF_RANGE}
             ELSE {_UNREADABLE} END"""


def _count_cleaning_outcomes(
    bronze: DataFrame, outcome_exprs: Mapping[str, str]
) -> DataFrame:
    counts = [
        F.expr(f"count_if(fate = {code}) AS {name}")
        for code, name in enumerate(_CLEANING_OUTCOMES)
    ]
    return (
        bronze.selectExpr(
            "snapshot_date", f"array({', '.join(outcome_exprs.values())}) AS fates"
        )
        .selectExpr("snapshot_date", "posexplode_outer(fates) AS (column_no, fate)")
        .groupBy("column_no", "snapshot_date")
        .agg(F.expr("count(1) AS row_count"), *counts)
        .selectExpr(
            f"{literal(list(outcome_exprs))}[column_no] AS column_name",
            "snapshot_date",
            "row_count",
            *_CLEANING_OUTCOMES,
        )
    )


def summarize_cleaning_losses(
    attributes: DataFrame, financials: DataFrame
) -> DataFrame:
    """Count the bronze values that cleaning keeps or drops, by reason, per numeric profile column and month."""
    parsed, numeric_exprs = cleaning.parse_financial_numbers(financials)
    del numeric_exprs[
        "num_of_loan"
    ]  # Silver derives this from the loan list, so it has no cleaning losses.
    financial_outcomes = {
        name: _cleaning_outcome_expr(name, expr, parsing.is_number_placeholder(name))
        for name, expr in numeric_exprs.items()
    }
    age_outcome = {"age": _cleaning_outcome_expr("age", cleaning.valid_age_expr("age"))}
    return union_by_name(
        [
            _count_cleaning_outcomes(attributes, age_outcome),
            _count_cleaning_outcomes(parsed, financial_outcomes),
        ]
    )
