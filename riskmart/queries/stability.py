"""Queries for population stability (drift against the champion model's training data), alerts and reports."""

from pyspark.sql import DataFrame, SparkSession

from riskmart.concurrency import run_concurrently
from riskmart.monitoring import reports, stability
from riskmart.monitoring.attribution import compute_score_shifts
from riskmart.monitoring.drift import (
    MONITORED_COLUMNS,
    DriftMonitor,
    get_top_drifted_inputs,
)
from riskmart.monitoring.performance import get_dominant_versions, matured_cohort
from riskmart.operators import psi
from riskmart.plans.mart import DataMart
from riskmart.plans.monitoring import list_alerts, monitor, monitor_stability
from riskmart.queries.book import LoanBook
from riskmart.scratch import checkpoint


def build_drift_monitor(book: LoanBook) -> DriftMonitor:
    """Build a drift monitor over all months, computing features once for both the baseline and current data."""
    features, outcomes, champions = run_concurrently(
        book.spark,
        lambda: checkpoint(book.features().selectExpr(*MONITORED_COLUMNS)),
        lambda: checkpoint(book.outcomes()),
        book.champions,
    )
    return DriftMonitor.of(features, outcomes, champions)


def _compute_coverage_shift(book: LoanBook) -> DataFrame:
    features = checkpoint(
        book.features().select("loan_id", "snapshot_date", "has_clickstream_history")
    )
    return DriftMonitor.of(features, book.outcomes(), book.champions()).coverage_shift()


def _build_monitoring_mart(book: LoanBook) -> DataMart:
    return book.mart("labels", "features", "predictions", "bank", "decisions")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's monthly population stability index (PSI) against the champion's training data."""
    drift_df = build_drift_monitor(LoanBook(spark, data_dir)).input_drift()
    return drift_df.select("snapshot_date", "model_version", "feature", "psi", "status")


def approx_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature drift using approximate deciles as bin edges, which are listed in ``edges``."""
    drift_df = (
        build_drift_monitor(LoanBook(spark, data_dir))
        .sharing_baseline()
        .input_drift(psi.sketched_bins)
    )
    edges_expr = "IF(is_discrete, NULL, slice(quantiles, 2, 9)) AS edges"
    return drift_df.selectExpr(
        "snapshot_date",
        "feature",
        "baseline_rows",
        "current_rows",
        edges_expr,
        "psi",
        "status",
    )


def drift_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's monthly drift per bin, showing where the distribution shifted."""
    return psi.explode_bin_details(
        build_drift_monitor(LoanBook(spark, data_dir)).input_drift(),
        ["snapshot_date", "feature"],
    )


def top_drifted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most drifted features per month, with their drift in the previous month."""
    return get_top_drifted_inputs(feature_drift(spark, data_dir), 5)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's issued scores with the champion's scores on its own training data."""
    book = LoanBook(spark, data_dir)
    return build_drift_monitor(book).score_drift(book.scores())


def score_shift_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each month's shift in mean log-odds, relative to the champion's training data, to the features."""
    return compute_score_shifts(build_drift_monitor(LoanBook(spark, data_dir)))


def coverage_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shift in missing clickstream history among new loans, relative to the champion's training data."""
    return _compute_coverage_shift(LoanBook(spark, data_dir))


def stability_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the stability table: feature drift, score drift, coverage and a summary per month."""
    mart = _build_monitoring_mart(LoanBook(spark, data_dir))
    monitor_stability(mart)
    return mart.stability.read()


def stability_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall stability status, maximum feature drift and model version for each month."""
    return stability.get_metric_series(
        stability_monitor(spark, data_dir), stability.OVERALL
    )


def stability_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months whose drift requires action, with the causes and the most drifted features."""
    book = LoanBook(spark, data_dir)
    return stability.stability_alerts(
        stability.measure_stability(build_drift_monitor(book), book.scores())
    )


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stability and performance alerts, read back from their stored JSON events."""
    mart = _build_monitoring_mart(LoanBook(spark, data_dir))
    monitor(mart)
    return list_alerts(mart)


def monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly series for the monitoring charts: drift, performance, promotions and model selection."""
    mart = _build_monitoring_mart(LoanBook(spark, data_dir))
    monitor(mart)
    report_inputs = (
        mart.stability.read(),
        mart.performance.read(),
        mart.decisions.timeline(),
        mart.bank.read(),
    )
    return reports.monitoring_report(*report_inputs)


def version_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first model version change on each of the performance and stability timelines."""
    book = LoanBook(spark, data_dir)
    timelines = {
        "performance": get_dominant_versions(
            matured_cohort(book.scores(), book.outcomes()), ["cohort_month"]
        ),
        "stability": _compute_coverage_shift(book).select(
            "snapshot_date", "model_version"
        ),
    }
    return reports.get_first_version_changes(timelines)
