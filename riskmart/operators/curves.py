"""Delinquency curves and roll rates over the loan lifecycle, used to choose the label definition."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmart.functions.arrears import past_due_flag
from riskmart.functions.literals import literal
from riskmart.functions.windows import over
from riskmart.operators.joins import join_splitting_hot_keys
from riskmart.operators.labels import DEFAULT_RULE

FINAL_INSTALLMENT = 10

# Lower bound of each delinquency band, in days past due.
DPD_BANDS = (30, 60, 90)

VINTAGE_COLUMNS = {
    "cohort_month": "date",
    "mob": "int",
    "row_count": "bigint",
    "bad_rows": "bigint",
    "bad_rate": "double",
}


def _compute_bad_rates(loans: DataFrame, by: Sequence[str], dpd: int) -> DataFrame:
    bad_count_expr = f"sum({past_due_flag('dpd', dpd)})"
    return loans.groupBy(*by).agg(
        expr("count(1) AS row_count"),
        expr(f"{bad_count_expr} AS bad_rows"),
        expr(f"{bad_count_expr} / count(1) AS bad_rate"),
    )


def _filter_started_before(loans: DataFrame, cutoff_date: date) -> DataFrame:
    return loans.filter(f"loan_start_date < {literal(cutoff_date)}")


def compute_bad_rate_by_mob(
    loans: DataFrame, started_before: date, dpd: int = DEFAULT_RULE.dpd
) -> DataFrame:
    """Compute the share of past-due ledger rows by month on book, for loans old enough to have reached term."""
    return _compute_bad_rates(
        _filter_started_before(loans, started_before), ["mob"], dpd
    )


def compute_vintage_curves(loans: DataFrame, dpd: int = DEFAULT_RULE.dpd) -> DataFrame:
    """Compute the non-cumulative bad rate by origination cohort and month on book. ``loans`` may be a stream."""
    originated = loans.filter("loan_start_date IS NOT NULL")
    cohorts = originated.selectExpr(
        "*", "trunc(loan_start_date, 'month') AS cohort_month"
    )
    return _compute_bad_rates(cohorts, ["cohort_month", "mob"], dpd)


def get_completed_loans(
    loans: DataFrame, started_before: date, dpd: int = DEFAULT_RULE.dpd
) -> DataFrame:
    """Return the final-instalment ledger rows, with ``dpd_flag`` indicating whether the loan ended past due."""
    return (
        _filter_started_before(
            loans.filter(f"installment_num = {FINAL_INSTALLMENT}"), started_before
        )
        .select(
            "loan_id",
            "customer_id",
            "loan_start_date",
            "snapshot_date",
            "overdue_amt",
            "dpd",
        )
        .selectExpr("*", f"{past_due_flag('dpd', dpd)} AS dpd_flag")
    )


def with_early_label(completed_loans: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each loan's maximum label as ``early_label``, or null if it has none."""
    max_labels = labels.groupBy("loan_id").agg(expr("max(label) AS early_label"))
    return join_splitting_hot_keys(completed_loans, max_labels, ["loan_id"], "left")


def evaluate_label_definitions(
    loans: DataFrame, completed_loans: DataFrame, thresholds: Sequence[int] = DPD_BANDS
) -> DataFrame:
    """Evaluate how well each combination of DPD threshold and earlier month on book predicts final loan outcomes."""
    outcomes = completed_loans.groupBy("loan_id").agg(expr("max(dpd_flag) AS outcome"))
    interim_snapshots = loans.filter(
        f"mob BETWEEN 1 AND {FINAL_INSTALLMENT - 1}"
    ).select("loan_id", "mob", "dpd")
    return (
        join_splitting_hot_keys(interim_snapshots, outcomes, ["loan_id"])
        .selectExpr(
            "mob", "dpd", "outcome", f"explode({literal(thresholds)}) AS dpd_threshold"
        )
        .selectExpr("*", f"{past_due_flag('dpd', 'dpd_threshold')} AS label")
        .groupBy("dpd_threshold", "mob")
        .agg(
            expr("count(1) AS row_count"),
            expr("avg(label) AS bad_rate"),
            expr("sum(outcome) AS final_bads"),
            expr("sum(label * outcome) AS caught"),
            expr("try_divide(sum(label * outcome), sum(outcome)) AS capture_rate"),
            expr("sum(label * (1 - outcome)) AS cured"),
        )
        .selectExpr("concat(dpd_threshold, 'dpd_', mob, 'mob') AS label_def", "*")
    )


def compute_roll_rates(loans: DataFrame, bands: Sequence[int] = DPD_BANDS) -> DataFrame:
    """Compute loan counts and transition rates between delinquency bands from each calendar month to the next.

    A loan's band is the highest reached by any of its rows that month, or 0 if none. A loan with no row in the next
    month has a null ``to_band`` and is excluded from the rates. Rows with a null ``loan_id`` are dropped.

    The ledger is shuffled once, as sets of (month, band), which stay small even for heavily duplicated loans.
    """
    band = (
        f"coalesce(array_max(filter({literal(bands)}, days -> dpd >= days)), 0) AS band"
    )
    max_band_per_month = "filter(seen, (entry, place) -> NOT (entry.snapshot_date <=> get(seen, place + 1).snapshot_date))"
    to_band = "IF(next.snapshot_date = add_months(entry.snapshot_date, 1), next.band, NULL) AS to_band"
    transition_count = "IF(to_band IS NULL, NULL, loans)"
    return (
        loans.filter("loan_id IS NOT NULL")
        .groupBy("loan_id")
        .agg(expr(f"sort_array(collect_set(struct(snapshot_date, {band}))) AS seen"))
        .selectExpr(f"{max_band_per_month} AS history")
        .selectExpr("history", "posexplode_outer(history) AS (place, entry)")
        .selectExpr("entry", "get(history, place + 1) AS next")
        .selectExpr("entry.snapshot_date", "entry.band AS from_band", to_band)
        .groupBy("snapshot_date", "from_band", "to_band")
        .agg(expr("count(1) AS loans"))
        .selectExpr(
            "*",
            f"{transition_count} / sum({transition_count}) {over(['snapshot_date', 'from_band'])} AS roll_rate",
        )
    )
