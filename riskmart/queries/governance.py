"""Model governance queries: the model registry, promotion decisions and champion scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskmart.models import bank
from riskmart.models.champions import Champions
from riskmart.models.inputs import MODEL_INPUTS
from riskmart.models.model import load_models
from riskmart.models.promotion import backtest, decisions_to_df, evaluate_challengers
from riskmart.months import get_distinct_months
from riskmart.operators.copies import select_with_weight, weighted_sum_expr
from riskmart.operators.labels import filter_loans_at_mob
from riskmart.operators.training_set import get_holdout_rows, summarize_splits
from riskmart.plans.mart import DataMart
from riskmart.plans.scoring import score_months
from riskmart.queries.book import LoanBook
from riskmart.scratch import checkpoint
from riskmart.sources.schemas import LOANS


def _build_scored_mart(book: LoanBook) -> DataMart:
    mart = book.mart("features", "bank", "decisions")
    score_months(mart)
    return mart


def _materialize_labelled_loans(book: LoanBook) -> DataFrame:
    """Checkpoint the labelled loans' evaluation columns so the join runs once across all challenger evaluations."""
    labelled_df = book.labelled(run_date=None)
    return checkpoint(
        select_with_weight(
            labelled_df, "snapshot_date", "usable_from", "label", *MODEL_INPUTS
        )
    )


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new loan's default probability with that month's champion, quarantining ambiguous loan IDs."""
    return _build_scored_mart(LoanBook(spark, data_dir)).predictions.read()


def scoring_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows quarantined by batch scoring, each with the issue to fix in the source data."""
    return _build_scored_mart(LoanBook(spark, data_dir)).quarantine.read()


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every model with its dates and training counts, then read back and list the stored models."""
    book = LoanBook(spark, data_dir)
    mart = book.mart()
    splits_df = summarize_splits(
        book.labelled(run_date=None), get_distinct_months(book.bank(), "train_date")
    )
    mart.bank.save_rows(bank.with_training_metadata(book.bank(), splits_df))
    return bank.list_models(mart.bank.read())


def model_choice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often and by how much boosting performed better on validation, and which family is selected."""
    return bank.model_selection_summary(LoanBook(spark, data_dir).bank())


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest coefficients by magnitude for each stored logistic model."""
    return bank.rank_coefficients(LoanBook(spark, data_dir).bank()).filter(
        "magnitude_rank <= 10"
    )


def promotion_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline of promotion decisions, with retries deduplicated to one decision per run date."""
    return LoanBook(spark, data_dir).mart("decisions").decisions.timeline()


def champion_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion model as of each month with loan originations."""
    book = LoanBook(spark, data_dir)
    originations_df = (
        filter_loans_at_mob(book.silver(LOANS), 0)
        .groupBy("snapshot_date")
        .agg(expr("count(1) AS originations"))
    )
    return book.champions().describe(originations_df)


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate each stored model against the logged champion as of the day before its run date."""
    book = LoanBook(spark, data_dir)
    labelled_df = _materialize_labelled_loans(book)
    decisions = evaluate_challengers(
        labelled_df, load_models(book.bank()), book.champions(), carry_forward=False
    )
    holdout_counts_df = (
        get_holdout_rows(labelled_df)
        .groupBy("run_date")
        .agg(expr(weighted_sum_expr(labelled_df)).alias("test_rows"))
    )
    return (
        decisions_to_df(spark, decisions)
        .join(holdout_counts_df, "run_date", "left")
        .selectExpr(
            "challenger",
            "run_date",
            "coalesce(test_rows, 0) AS test_rows",
            "challenger_test_auc",
            "champion_before AS champion",
            "champion_test_auc",
            "promoted AS promote",
        )
    )


def champion_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all challenger evaluations in order, starting with no champion and carrying promotions forward."""
    book = LoanBook(spark, data_dir)
    return decisions_to_df(
        spark,
        evaluate_challengers(
            _materialize_labelled_loans(book), load_models(book.bank()), Champions({})
        ),
    )


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each stored model on every out-of-sample labelled cohort to measure performance over time."""
    book = LoanBook(spark, data_dir)
    return backtest(book.labelled(), load_models(book.bank()))
