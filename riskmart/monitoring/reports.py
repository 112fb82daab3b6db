"""Reporting tables for the monitoring charts. Inputs have only a few rows per month, so windows are small."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmart.functions.windows import over
from riskmart.models.bank import model_selection_summary
from riskmart.monitoring.performance import get_dominant_versions
from riskmart.monitoring.stability import summarize_by_month
from riskmart.operators.unions import union_with_table_name, union_by_name


def _midpoint(start_col: str, end_col: str) -> str:
    """Return SQL for the midpoint of two dates, as a timestamp without time zone that may fall at noon."""
    return f"timestampadd(HOUR, 12 * datediff({end_col}, {start_col}), CAST({start_col} AS timestamp_ntz)) AS midpoint"


def union_alerts(
    stability_alerts: DataFrame, performance_alerts: DataFrame
) -> DataFrame:
    """Union stability and performance alerts. Columns specific to the other alert type are null."""
    stability_cols = [
        "model_version",
        "score_psi",
        "current_share",
        "baseline_share",
        "top_features",
    ]
    performance_cols = ["cohort_month", "auc", "previous_auc", "mom_drop_pct"]
    alerts = union_by_name(
        [
            stability_alerts.selectExpr(
                "*", "'stability' AS alert_kind", "'act' AS status"
            ),
            performance_alerts.selectExpr("*", "'performance' AS alert_kind"),
        ]
    )
    return alerts.select(
        "snapshot_date",
        "alert_kind",
        "status",
        *stability_cols,
        *performance_cols,
        "reason",
    )


def monitoring_report(
    stability: DataFrame,
    performance: DataFrame,
    decisions: DataFrame,
    model_registry: DataFrame,
) -> DataFrame:
    """Join drift, performance, promotion decisions and model selection on run date, without forward filling."""
    metrics = performance.selectExpr(
        "snapshot_date AS run_date",
        "cohort_month",
        "scoring_model_version",
        "auc",
        "ks",
    )
    return (
        summarize_by_month(stability)
        .join(metrics, "run_date", "full")
        .join(
            decisions.select(
                "run_date", "challenger_test_auc", "champion_test_auc", "promoted"
            ),
            "run_date",
            "full",
        )
        .join(
            model_selection_summary(model_registry).select(
                "run_date", "model_type", "boosted_lead"
            ),
            "run_date",
            "full",
        )
    )


def champion_tenure(labeled_scores: DataFrame) -> DataFrame:
    """Return the range of matured cohorts in which each model version scored the most rows."""
    return (
        get_dominant_versions(labeled_scores, ["cohort_month"])
        .groupBy(expr("scoring_model_version AS model_version"))
        .agg(
            expr("min(cohort_month) AS first_cohort"),
            expr("max(cohort_month) AS last_cohort"),
            expr("count(1) AS cohorts"),
        )
        .selectExpr(
            "model_version",
            f"row_number() {over([], 'first_cohort')} AS champion_no",
            "first_cohort",
            "last_cohort",
            "cohorts",
            _midpoint("first_cohort", "last_cohort"),
        )
    )


def get_first_version_changes(timelines: Mapping[str, DataFrame]) -> DataFrame:
    """Return the first version change in each named timeline. Each must have two columns: date, then version."""
    window = over(["timeline"], "date_after")
    return (
        union_with_table_name(
            timelines, "timeline", lambda df: df.toDF("date_after", "version_after")
        )
        .selectExpr(
            "timeline",
            f"lag(date_after) {window} AS date_before",
            f"lag(version_after) {window} AS version_before",
            "date_after",
            "version_after",
        )
        .filter("version_before != version_after")
        .selectExpr(
            "*",
            _midpoint("date_before", "date_after"),
            f"row_number() {window} AS change_no",
        )
        .filter("change_no = 1")
        .drop("change_no")
    )
