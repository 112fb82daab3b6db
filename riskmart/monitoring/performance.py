"""Evaluate model performance on scored loans once their labels are available."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmart.functions.status import status_above
from riskmart.functions.windows import over, previous_month_value
from riskmart.operators.accuracy import compute_discrimination
from riskmart.operators.copies import select_with_weight, weighted_sum_expr
from riskmart.operators.joins import join_splitting_hot_keys
from riskmart.operators.labels import LABEL_LAG
from riskmart.operators.unions import union_by_name
from riskmart.scratch import checkpoint

# Thresholds for a cohort's AUC gap to the model's test AUC, and for its relative month-over-month drop.
GAP_WATCH = 0.05
GAP_ACT = 0.08
MONTHLY_DROP_LIMIT = 0.05

EVALUATION_COLUMNS = {
    "snapshot_date": "date",
    "cohort_month": "date",
    "scoring_model_version": "string",
    "n": "bigint",
    "bad_rate": "double",
    "auc": "double",
    "gini": "double",
    "ks": "double",
    "expected_auc": "double",
    "auc_gap": "double",
}
PERFORMANCE_COLUMNS = {
    **EVALUATION_COLUMNS,
    "status": "string",
    "mom_drop_pct": "double",
    "alert": "boolean",
}
PERFORMANCE_ALERT_COLUMNS = {
    "snapshot_date": "date",
    "cohort_month": "date",
    "auc": "double",
    "previous_auc": "double",
    "mom_drop_pct": "double",
    "status": "string",
    "auc_fell": "boolean",
    "status_act": "boolean",
    "reason": "string",
}


def join_scores_to_labels(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Join scores to labels on ``loan_id`` only, regardless of their dates."""
    loan_scores = scores.selectExpr(
        "loan_id", "snapshot_date AS scored_month", "model_version", "score"
    )
    loan_labels = select_with_weight(
        labels, "loan_id", "snapshot_date AS label_month", "label"
    )
    joined = join_splitting_hot_keys(loan_scores, loan_labels, ["loan_id"])
    return select_with_weight(
        joined,
        "loan_id",
        "scored_month",
        "label_month",
        "model_version",
        "score",
        "label",
    )


def scores_by_due_month(scores: DataFrame, lag: int = LABEL_LAG) -> DataFrame:
    """Shift ``snapshot_date`` to the month the label is due, keeping the scoring month as ``cohort_month``."""
    return scores.selectExpr(
        "loan_id",
        f"add_months(snapshot_date, {lag}) AS snapshot_date",
        "snapshot_date AS cohort_month",
        "customer_id",
        "model_version",
        "score",
    )


def with_labels(due_scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Join ``scores_by_due_month`` output to labels on loan and month. Duplicate keys on either side fan out."""
    join_keys = ["loan_id", "snapshot_date"]
    return join_splitting_hot_keys(
        due_scores, select_with_weight(labels, *join_keys, "label"), join_keys
    )


def matured_cohort(
    scores: DataFrame, labels: DataFrame, lag: int = LABEL_LAG
) -> DataFrame:
    """Join each label to its loan's scores from exactly ``lag`` months earlier."""
    return with_labels(scores_by_due_month(scores, lag), labels)


def with_occupation(labeled_scores: DataFrame, attributes: DataFrame) -> DataFrame:
    """Add the occupation at application time. Conflicting values resolve to the minimum to avoid join fan-out."""
    occupations = attributes.groupBy(
        "customer_id", expr("snapshot_date AS cohort_month")
    ).agg(expr("min(occupation) AS occupation"))
    joined = join_splitting_hot_keys(
        labeled_scores, occupations, ["customer_id", "cohort_month"], "left"
    )
    return joined.fillna({"occupation": "Unknown"})


def get_dominant_versions(labeled_scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the most frequent ``scoring_model_version`` per group, breaking ties by the smallest name."""
    return (
        labeled_scores.groupBy(*by, "model_version")
        .agg(expr(weighted_sum_expr(labeled_scores)).alias("n"))
        .groupBy(*by)
        .agg(
            expr(
                "min_by(model_version, struct(-n, model_version)) AS scoring_model_version"
            )
        )
    )


def evaluate_cohorts(
    labeled_scores: DataFrame, model_registry: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute performance metrics per ``by`` segment and month, including the gap to the scoring model's test AUC."""
    cohort_keys = [*by, "snapshot_date", "cohort_month"]
    labeled_scores = checkpoint(
        select_with_weight(
            labeled_scores, *cohort_keys, "model_version", "score", "label"
        )
    )
    test_aucs = model_registry.selectExpr(
        "model_version AS scoring_model_version", "results.auc_test AS expected_auc"
    )
    return (
        compute_discrimination(labeled_scores, cohort_keys)
        .join(
            get_dominant_versions(labeled_scores, cohort_keys).join(
                test_aucs, "scoring_model_version", "left"
            ),
            cohort_keys,
        )
        .selectExpr("*", "bads / n AS bad_rate", "expected_auc - auc AS auc_gap")
        .select(*by, *EVALUATION_COLUMNS)
    )


def with_alert_status(
    metrics: DataFrame, by: Sequence[str] = (), previous: DataFrame | None = None
) -> DataFrame:
    """Add ``status``, ``previous_auc``, ``mom_drop_pct`` and ``alert`` to monthly performance metrics.

    A gap in the watch band directly after a ``watch`` month escalates to ``act``. Escalation then resets,
    so a streak of consecutive months in the band alternates, with every second month escalated.

    To continue an existing series, pass the final rows of the month before the first evaluated one as ``previous``.
    Window partitions contain one row per month.
    """
    series = metrics.selectExpr(
        "*", f"{status_above('auc_gap', GAP_WATCH, GAP_ACT)} AS band", "true AS is_new"
    )
    if previous is not None:
        series = union_by_name(
            [
                series,
                previous.selectExpr(
                    *by, "snapshot_date", "auc", "status AS band", "false AS is_new"
                ),
            ]
        )
    streak_id = f"add_months(snapshot_date, -row_number() {over([*by, 'band'], 'snapshot_date')})"
    streak_position = f"row_number() {over([*by, 'band', 'stretch'], 'snapshot_date')}"
    return (
        series.selectExpr("*", f"{previous_month_value('auc', by)} AS previous_auc")
        .selectExpr("*", f"{streak_id} AS stretch")
        .selectExpr(
            "*",
            f"IF(band = 'watch' AND {streak_position} % 2 = 0, 'act', band) AS status",
            "try_divide(previous_auc - auc, previous_auc) AS mom_drop_pct",
        )
        .filter("is_new")
        .selectExpr(
            "*",
            f"(mom_drop_pct > {MONTHLY_DROP_LIMIT}D) IS TRUE AS auc_fell",
            "status = 'act' AS status_act",
        )
        .selectExpr("*", "auc_fell OR status_act AS alert")
        .drop("band", "stretch", "is_new")
    )


def performance_alerts(performance: DataFrame) -> DataFrame:
    """Return one alert per flagged month, with the reasons it was triggered."""
    reason = """
        concat_ws('; ',
            IF(auc_fell, format_string('AUC is %.1f%% below the previous cohort', 100 * mom_drop_pct), NULL),
            IF(status_act, format_string('AUC falls short of what %s promised', scoring_model_version), NULL))"""
    return (
        performance.filter("alert")
        .selectExpr("*", f"{reason} AS reason")
        .select(*PERFORMANCE_ALERT_COLUMNS)
    )
