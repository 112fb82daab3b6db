"""Queries that run a streaming job over all available input files and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from riskmart.concurrency import map_concurrently
from riskmart.operators import profiling
from riskmart.operators.unions import union_with_table_name
from riskmart.queries.book import LoanBook
from riskmart.sources.csv_files import stream_extract
from riskmart.sources.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS, SOURCES
from riskmart.streaming import datamart, models
from riskmart.streaming.sinks import await_streams


def stream_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV extracts into bronze and count total and late-arriving rows per month."""
    book = LoanBook(spark, data_dir)
    mart = book.mart()
    extracts_dir = book.export_extracts()
    raw_streams = {
        source: stream_extract(spark, extracts_dir, source) for source in SOURCES
    }
    await_streams(
        [
            datamart.stream_to_bronze(mart, source, df)
            for source, df in raw_streams.items()
        ]
    )
    bronze_dfs = {source.name: mart.bronze[source].read() for source in SOURCES}
    return union_with_table_name(bronze_dfs, "source_table", profiling.monthly_arrivals)


def stream_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label store from the ledger stream."""
    book = LoanBook(spark, data_dir)
    mart = book.mart()
    datamart.label_ledger(mart, book.arriving(LOANS)).awaitTermination()
    return mart.labels.read()


def stream_vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's delinquency curve incrementally from the ledger stream."""
    book = LoanBook(spark, data_dir)
    mart = book.mart()
    datamart.track_vintages(mart, book.arriving(LOANS)).awaitTermination()
    return datamart.get_vintage_table(mart).read()


def stream_clickstream_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's three-month clickstream means incrementally as activity arrives."""
    book = LoanBook(spark, data_dir)
    mart = book.mart()
    datamart.track_lookback(mart, book.arriving(CLICKSTREAM)).awaitTermination()
    return datamart.read_current_lookback(mart)


def stream_profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build applicant profiles by joining two streams whose matching rows may arrive at different times."""
    book = LoanBook(spark, data_dir)
    mart = book.mart()
    datamart.join_profiles(
        mart, book.arriving(ATTRIBUTES), book.arriving(FINANCIALS)
    ).awaitTermination()
    return datamart.get_profile_table(mart).read()


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new loan as its origination row arrives, using that month's champion model."""
    book = LoanBook(spark, data_dir)
    mart = book.mart("bank", "decisions")
    profile_sources = (ATTRIBUTES, FINANCIALS, CLICKSTREAM)
    map_concurrently(
        spark,
        lambda source: mart.silver[source].replace(book.silver(source)),
        profile_sources,
    )
    models.score_originations(mart, book.arriving(LOANS)).awaitTermination()
    return mart.predictions.read()


def stream_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly score drift incrementally from the stream of issued scores."""
    book = LoanBook(spark, data_dir)
    mart = book.mart("labels", "features", "bank", "decisions")
    models.track_score_drift(mart, book.arriving_scores()).awaitTermination()
    return models.get_score_drift_table(mart).read()


def stream_performance_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute cohort performance and escalation as outcomes and scores arrive in any order."""
    book = LoanBook(spark, data_dir)
    mart = book.mart("bank")
    models.track_performance(
        mart, book.arriving(LOANS), book.arriving_scores()
    ).awaitTermination()
    return mart.performance.read()
