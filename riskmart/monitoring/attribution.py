"""Attribute each month's change in mean log-odds from the training baseline to individual features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskmart.errors import DataCheckError
from riskmart.functions.literals import literal
from riskmart.functions.windows import over
from riskmart.models.explanation import ADDITIVITY_TOLERANCE, Explanation
from riskmart.models.model import CreditModel
from riskmart.monitoring.drift import DriftMonitor
from riskmart.operators.copies import (
    WEIGHT_COLUMN,
    row_weight_expr,
    mean,
    weighted_sum_expr,
)
from riskmart.operators.long_form import with_feature_names
from riskmart.operators.unions import union_by_name
from riskmart.scratch import checkpoint
from riskmart.sources.local import create_local_dataframe

SHIFT_COLUMNS = {
    "snapshot_date": "date",
    "feature": "string",
    "model_version": "string",
    "baseline_rows": "bigint",
    "current_rows": "bigint",
    "shift": "double",
    "total_shift": "double",
    "shift_rank": "int",
}

# Differences beyond this precision are floating-point noise and must not count as a shift or break a tie.
_DECIMALS = 12


def _mean_contributions(monitor: DriftMonitor, model: CreditModel) -> DataFrame:
    """Compute ``n`` and the mean ``contribution`` and ``margin`` per feature for each month ``model`` was champion.

    The training baseline is explained once for all months and has a null ``snapshot_date``.
    """
    baseline_df = monitor.labelled.filter(f"usable_from <= {literal(model.train_date)}")
    current_df = monitor.current.filter(
        f"model_version = {literal(model.model_version)}"
    )
    combined_df = union_by_name(
        df.selectExpr(
            f"{month_sql} AS snapshot_date",
            f"{row_weight_expr(df)} AS {WEIGHT_COLUMN}",
            *model.features,
        )
        for month_sql, df in (
            ("date(NULL)", baseline_df),
            ("snapshot_date", current_df),
        )
    )
    explanation = Explanation.of(combined_df, model, against_average=False)
    by = ["model_version", "snapshot_date"]
    long_df = explanation.rows.selectExpr(
        *by,
        WEIGHT_COLUMN,
        "margin",
        "posexplode_outer(contributions) AS (feature_no, part)",
    )

    def stable_mean(column: str) -> Column:
        # Use the exact value for a constant feature: accumulated rounding error would produce a spurious shift.
        return expr(
            f"IF(min({column}) = max({column}), min({column}), {mean(long_df, column)})"
        )

    means_df = long_df.groupBy(*by, "feature_no").agg(
        expr(weighted_sum_expr(long_df)).alias("n"),
        stable_mean("part").alias("contribution"),
        stable_mean("margin").alias("margin"),
    )
    return with_feature_names(means_df, explanation.features)


def _training_baseline(column: str) -> str:
    return f"max(IF(snapshot_date IS NULL, {column}, NULL)) {over(['model_version', 'feature'])}"


def _change_from_baseline(column: str) -> str:
    change = f"{column} - {_training_baseline(column)}"
    return f"IF(abs({change}) < 1e-{_DECIMALS}D, 0D, {change})"


def validate_shifts(shifts_df: DataFrame) -> None:
    """Raise ``DataCheckError`` unless each month's shifts sum to ``total_shift``, which is computed independently."""
    errors_df = shifts_df.groupBy("snapshot_date").agg(
        expr("abs(sum(shift) - max(total_shift)) AS error")
    )
    if failed_rows := errors_df.filter(
        f"error IS NULL OR error > {ADDITIVITY_TOLERANCE}D"
    ).collect():
        months = ", ".join(sorted(str(row.snapshot_date) for row in failed_rows))
        raise DataCheckError(
            f"the inputs' shifts do not add up to the change in log-odds in {months}"
        )


def compute_score_shifts(monitor: DriftMonitor) -> DataFrame:
    """Compute and validate ``SHIFT_COLUMNS`` for every monitored month and each of its champion's features.

    ``shift`` is the feature's mean contribution in the month minus its mean in training; positive means higher
    risk. All rows are included, with or without clickstream. Features are ranked by absolute shift, then by name.
    Only partial aggregates per month and feature are shuffled.
    """
    if not monitor.champions.models:
        return create_local_dataframe(monitor.current.sparkSession, [], SHIFT_COLUMNS)
    shared_monitor = monitor.sharing_baseline()
    rank_window = over(
        ["snapshot_date"], f"round(abs(shift), {_DECIMALS}) DESC, feature"
    )
    shifts_df = checkpoint(
        union_by_name(
            _mean_contributions(shared_monitor, model)
            for model in shared_monitor.champions.models
        )
        .selectExpr(
            "snapshot_date",
            "feature",
            "model_version",
            f"{_training_baseline('n')} AS baseline_rows",
            "n AS current_rows",
            f"{_change_from_baseline('contribution')} AS shift",
            f"{_change_from_baseline('margin')} AS total_shift",
        )
        .filter("snapshot_date IS NOT NULL AND baseline_rows IS NOT NULL")
        .selectExpr("*", f"row_number() {rank_window} AS shift_rank")
    )
    validate_shifts(shifts_df)
    return shifts_df
