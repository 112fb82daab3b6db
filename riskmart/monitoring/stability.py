"""Monthly drift metrics in long format, and the alerts derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from riskmart.concurrency import map_concurrently
from riskmart.functions.status import PSI_ACT, worst_status
from riskmart.monitoring.drift import DriftMonitor
from riskmart.operators.unions import union_by_name
from riskmart.scratch import checkpoint

# Values of the feature column for metrics that are not tied to a single input feature.
MODEL_SCORE = "model_score"
NO_CLICKSTREAM = "no_clickstream"
OVERALL = "max_feature_psi"

MAX_INPUTS_PER_ALERT = 5

STABILITY_COLUMNS = {
    "snapshot_date": "date",
    "model_version": "string",
    "metric": "string",
    "feature": "string",
    "metric_value": "double",
    "status": "string",
}
STABILITY_ALERT_COLUMNS = {
    "snapshot_date": "date",
    "model_version": "string",
    "score_psi": "double",
    "current_share": "double",
    "baseline_share": "double",
    "act_inputs": "int",
    "top_features": "array<string>",
    "top_psi": "array<double>",
    "score_act": "boolean",
    "coverage_act": "boolean",
    "reason": "string",
}

_MONTH_KEYS = ("snapshot_date", "model_version")
_IS_FEATURE_PSI = f"(metric = 'psi' AND feature != '{MODEL_SCORE}')"


def measure_stability(monitor: DriftMonitor, scores: DataFrame) -> DataFrame:
    """Eagerly compute feature drift, score drift and coverage, returning at most 53 rows per monitored month."""
    monitor = monitor.sharing_baseline()
    metric_builders = [
        lambda: monitor.input_drift().selectExpr(
            *_MONTH_KEYS, "'psi' AS metric", "feature", "psi AS metric_value", "status"
        ),
        lambda: monitor.score_drift(scores).selectExpr(
            *_MONTH_KEYS,
            "'psi' AS metric",
            f"'{MODEL_SCORE}' AS feature",
            "psi AS metric_value",
            "status",
        ),
        lambda: monitor.coverage_shift().selectExpr(
            *_MONTH_KEYS,
            "'share' AS metric",
            f"'{NO_CLICKSTREAM}' AS feature",
            "current_share AS metric_value",
            "status",
            "baseline_share",
        ),
    ]
    return union_by_name(
        map_concurrently(
            scores.sparkSession, lambda build: checkpoint(build()), metric_builders
        )
    )


def build_stability_table(metrics: DataFrame) -> DataFrame:
    """Append three summary rows per month to the metrics. The maximum feature PSI row holds the overall status."""
    monthly = metrics.groupBy(*_MONTH_KEYS).agg(
        expr(f"max(metric_value) FILTER (WHERE {_IS_FEATURE_PSI}) AS largest"),
        expr(f"{worst_status('status')} AS overall"),
        expr(f"double(count_if({_IS_FEATURE_PSI} AND status = 'watch')) AS watched"),
        expr(f"double(count_if({_IS_FEATURE_PSI} AND status = 'act')) AS acute"),
    )
    summary_expr = f"""
        stack(3, '{OVERALL}', largest, overall, 'n_features_watch', watched, 'n/a', 'n_features_act', acute, 'n/a')
        AS (feature, metric_value, status)"""
    return union_by_name(
        [metrics, monthly.selectExpr(*_MONTH_KEYS, "'summary' AS metric", summary_expr)]
    ).select(*STABILITY_COLUMNS)


def stability_alerts(metrics: DataFrame) -> DataFrame:
    """Return one alert per month with any metric in ``act`` status, listing the reasons and most drifted features."""
    is_drifted_feature = f"{_IS_FEATURE_PSI} AND status = 'act'"
    sort_struct = "struct(-metric_value AS negated, feature, metric_value)"
    features_by_psi_desc = (
        f"sort_array(collect_list({sort_struct}) FILTER (WHERE {is_drifted_feature}))"
    )
    reason = f"""
        concat_ws('; ',
            IF(act_inputs > 0, format_string('inputs drifted: %d beyond an index of {PSI_ACT}', act_inputs), NULL),
            IF(score_act, format_string('score drifted: index %.3f', score_psi), NULL),
            IF(coverage_act, 'far more loans lack clickstream history than in training', NULL))"""
    return (
        metrics.groupBy(*_MONTH_KEYS)
        .agg(
            expr(
                f"max(metric_value) FILTER (WHERE feature = '{MODEL_SCORE}') AS score_psi"
            ),
            expr(
                f"max(metric_value) FILTER (WHERE feature = '{NO_CLICKSTREAM}') AS current_share"
            ),
            expr("max(baseline_share) AS baseline_share"),
            expr(f"int(count_if({is_drifted_feature})) AS act_inputs"),
            expr(f"slice({features_by_psi_desc}, 1, {MAX_INPUTS_PER_ALERT}) AS worst"),
            expr(f"bool_or(feature = '{MODEL_SCORE}' AND status = 'act') AS score_act"),
            expr(
                f"bool_or(feature = '{NO_CLICKSTREAM}' AND status = 'act') AS coverage_act"
            ),
        )
        .filter("act_inputs > 0 OR score_act OR coverage_act")
        .selectExpr(
            "*",
            "worst.feature AS top_features",
            "worst.metric_value AS top_psi",
            f"{reason} AS reason",
        )
        .select(*STABILITY_ALERT_COLUMNS)
    )


def summarize_by_month(stability: DataFrame) -> DataFrame:
    """Return the baseline version, score PSI and overall status for each month of a stability table."""
    return stability.groupBy(expr("snapshot_date AS run_date")).agg(
        expr("min(model_version) AS baseline_version"),
        expr(
            f"max(metric_value) FILTER (WHERE feature = '{MODEL_SCORE}') AS score_psi"
        ),
        expr(f"max(status) FILTER (WHERE feature = '{OVERALL}') AS stability_status"),
    )


def get_metric_series(stability: DataFrame, feature: str) -> DataFrame:
    """Return the metric time series for ``feature``, sorted by date for plotting."""
    return (
        stability.filter(col("feature") == feature)
        .drop("feature")
        .orderBy("snapshot_date")
    )
