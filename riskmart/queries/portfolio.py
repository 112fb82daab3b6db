"""Portfolio queries on delinquency over the loan lifecycle."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskmart.operators import curves
from riskmart.operators.labels import compute_default_rates
from riskmart.queries.book import LoanBook
from riskmart.sources.schemas import LOANS

# Loans originated before this date had time to reach their final instalment within the reporting period.
COMPLETED_BEFORE = date(2024, 1, 1)


def default_rate_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each origination cohort's default rate at month 6 on book, including loans without a profile."""
    return compute_default_rates(LoanBook(spark, data_dir).labels())


def bad_rate_by_mob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delinquency curve of completed loans; its plateau suggests a month on book for the label."""
    return curves.compute_bad_rate_by_mob(
        LoanBook(spark, data_dir).silver(LOANS), COMPLETED_BEFORE
    )


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delinquency curve for each origination cohort."""
    return curves.compute_vintage_curves(LoanBook(spark, data_dir).silver(LOANS))


def completed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans at their tenth instalment, with their final outcome and their label at month 6 on book."""
    book = LoanBook(spark, data_dir)
    return curves.with_early_label(
        curves.get_completed_loans(book.silver(LOANS), COMPLETED_BEFORE), book.labels()
    )


def label_definition_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many eventual defaults each candidate label definition captures and how many of its bad loans cure."""
    loans_df = LoanBook(spark, data_dir).silver(LOANS)
    return curves.evaluate_label_definitions(
        loans_df, curves.get_completed_loans(loans_df, COMPLETED_BEFORE)
    )


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans that cure, stay or roll forward each month across the 0, 30, 60 and 90 days-past-due buckets."""
    return curves.compute_roll_rates(LoanBook(spark, data_dir).silver(LOANS))
