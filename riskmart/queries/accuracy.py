"""Model performance queries that evaluate issued scores against observed outcomes."""

from pyspark.sql import DataFrame, SparkSession

from riskmart.monitoring import performance, reports
from riskmart.operators import accuracy, calibration
from riskmart.operators.copies import select_with_weight
from riskmart.plans.monitoring import monitor_performance
from riskmart.queries.book import LoanBook
from riskmart.scratch import checkpoint
from riskmart.sources.schemas import ATTRIBUTES


def _get_matured_cohort(book: LoanBook) -> DataFrame:
    return performance.matured_cohort(book.scores(), book.outcomes())


def _get_scored_outcomes(book: LoanBook) -> DataFrame:
    return performance.join_scores_to_labels(book.scores(), book.outcomes())


def scored_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each issued score to its loan's label, regardless of when the label became available."""
    book = LoanBook(spark, data_dir)
    return performance.join_scores_to_labels(book.scores(), book.labels())


def matured_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each month's new labels to the scores issued for those loans six months earlier."""
    book = LoanBook(spark, data_dir)
    return performance.matured_cohort(book.scores(), book.labels()).drop("customer_id")


def auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC, Gini and KS of the issued scores for each model version."""
    return accuracy.compute_discrimination(
        _get_scored_outcomes(LoanBook(spark, data_dir)), ["model_version"]
    )


def approx_cohort_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC and KS for each matured cohort using sketches."""
    return accuracy.compute_approx_discrimination(
        _get_matured_cohort(LoanBook(spark, data_dir)), ["cohort_month"]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's full ROC curve, for choosing a score cutoff."""
    return accuracy.compute_roc_curve(
        _get_scored_outcomes(LoanBook(spark, data_dir)), ["model_version"]
    )


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each issued score a risk decile within its month."""
    return calibration.with_deciles(
        LoanBook(spark, data_dir).scores().drop("customer_id"), ["snapshot_date"]
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual default rates by score decile and overall."""
    return calibration.build_calibration_table(
        _get_scored_outcomes(LoanBook(spark, data_dir))
    )


def approx_calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual default rates by model version and approximate score decile."""
    outcomes_df = checkpoint(
        select_with_weight(
            _get_scored_outcomes(LoanBook(spark, data_dir)),
            "model_version",
            "score",
            "label",
        )
    )
    return calibration.build_approx_calibration_table(outcomes_df, ["model_version"])


def performance_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each matured cohort against its model's baseline AUC and escalate sustained degradation."""
    mart = LoanBook(spark, data_dir).mart("labels", "predictions", "bank")
    monitor_performance(mart)
    return mart.performance.read()


def performance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for months with a sharp AUC drop or performance that requires action."""
    book = LoanBook(spark, data_dir)
    return performance.performance_alerts(
        performance.with_alert_status(
            performance.evaluate_cohorts(_get_matured_cohort(book), book.bank())
        )
    )


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor performance separately for each occupation, since occupation is not a model input."""
    book = LoanBook(spark, data_dir)
    group_columns = ["occupation"]
    cohort_df = performance.with_occupation(
        _get_matured_cohort(book), book.silver(ATTRIBUTES)
    )
    status_df = performance.with_alert_status(
        performance.evaluate_cohorts(cohort_df, book.bank(), group_columns),
        group_columns,
    )
    return status_df.select(*group_columns, *performance.PERFORMANCE_COLUMNS)


def champion_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of evaluated cohorts for which each model was the primary scoring model."""
    return reports.champion_tenure(_get_matured_cohort(LoanBook(spark, data_dir)))
