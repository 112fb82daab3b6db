"""Data quality and completeness queries for the source data."""

from pyspark.sql import DataFrame, SparkSession

from riskmart.operators import profiling, quality
from riskmart.operators.features import APPLICATION_KEY, compute_join_coverage
from riskmart.operators.unions import union_with_table_name
from riskmart.queries.book import LoanBook
from riskmart.sources.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS, SOURCES


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source: row count, duplicates, months, customers and the customer with the most rows."""
    book = LoanBook(spark, data_dir)
    raw_dfs = {source.name: book.raw(source) for source in SOURCES}
    return union_with_table_name(raw_dfs, "source_table", profiling.source_profile)


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and approximate distinct customers per source and month, as a cheap check on each load."""
    book = LoanBook(spark, data_dir)
    return profiling.sketch_customers(
        {source.name: book.bronze(source) for source in SOURCES}
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each bronze column's data type per month from its string values and flag schema drift."""
    book = LoanBook(spark, data_dir)
    return profiling.infer_types(
        {source.name: book.bronze(source) for source in SOURCES}
    )


def data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the keys of the silver, gold and score tables are populated, unique and consistent."""
    book = LoanBook(spark, data_dir)
    loan_month_key = ["loan_id", "snapshot_date"]
    check_results = {
        "silver_loans": quality.check_key_constraints(
            book.silver(LOANS), loan_month_key
        ),
        "silver_attributes": quality.check_key_constraints(
            book.silver(ATTRIBUTES), APPLICATION_KEY
        ),
        "silver_financials": quality.check_key_constraints(
            book.silver(FINANCIALS), APPLICATION_KEY
        ),
        "silver_clickstream": quality.check_key_constraints(
            book.silver(CLICKSTREAM), APPLICATION_KEY
        ),
        "gold_label_store": quality.check_key_constraints(book.labels(), ["loan_id"]),
        "gold_feature_store": quality.check_key_constraints(
            book.counted_features(), ["loan_id"]
        ),
        "issued_scores": quality.check_key_constraints(book.scores(), loan_month_key),
    }
    return union_with_table_name(check_results, "table_name")


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many numeric profile values are retained by cleaning each month, and why the rest are dropped."""
    book = LoanBook(spark, data_dir)
    return quality.summarize_cleaning_losses(
        book.bronze(ATTRIBUTES), book.bronze(FINANCIALS)
    )


def origination_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new loans per month that the feature store join drops or fans out due to missing or duplicate profiles."""
    book = LoanBook(spark, data_dir)
    return compute_join_coverage(
        book.silver(LOANS), book.silver(ATTRIBUTES), book.silver(FINANCIALS)
    )
