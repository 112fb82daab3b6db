"""Model explainability queries: feature contributions and feature importance."""

from pyspark.sql import DataFrame, SparkSession

from riskmart.models.explanation import Explanation, get_top_inputs
from riskmart.models.model import BOOSTED, LOGISTIC, CreditModel, load_models
from riskmart.operators.unions import union_by_name
from riskmart.plans.explanation import (
    checkpoint_explanation_population,
    publish_importance,
)
from riskmart.queries.book import FIRST_TRAINING, LoanBook

_LOAN_KEY = ("loan_id", "snapshot_date")


def _get_population(book: LoanBook) -> DataFrame:
    return checkpoint_explanation_population(book.features(), FIRST_TRAINING)


def _get_latest_models_by_family(book: LoanBook) -> dict[str, CreditModel]:
    return {model.model_type: model for model in load_models(book.bank())}


def _explain_champion(book: LoanBook) -> Explanation:
    return Explanation.of(_get_population(book), book.champions().latest())


def linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-loan feature contributions to the latest logistic model's log-odds, relative to the average loan."""
    book = LoanBook(spark, data_dir)
    return Explanation.of(
        _get_population(book), _get_latest_models_by_family(book).get(LOGISTIC)
    ).per_input(_LOAN_KEY)


def tree_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each loan's log-odds from the latest boosted model into exact Shapley values."""
    book = LoanBook(spark, data_dir)
    return Explanation.of(
        _get_population(book), _get_latest_models_by_family(book).get(BOOSTED)
    ).per_input(_LOAN_KEY)


def additivity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check by month that contributions plus the base value equal the log-odds for each family's latest model."""
    book = LoanBook(spark, data_dir)
    population_df = _get_population(book)
    latest_models = _get_latest_models_by_family(book)
    explanations = [
        Explanation.of(population_df, latest_models.get(family))
        for family in (LOGISTIC, BOOSTED)
    ]
    return union_by_name(
        explanation.additivity(["snapshot_date"]) for explanation in explanations
    )


def feature_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the champion's features by importance, with share, direction and group, and also write them to CSV."""
    book = LoanBook(spark, data_dir)
    return publish_importance(book.mart(), _explain_champion(book))


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's 15 most important features and the concentration of its feature importance."""
    return get_top_inputs(_explain_champion(LoanBook(spark, data_dir)).importance(), 15)


def group_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the champion's feature importance across the four feature groups, by month and overall."""
    return _explain_champion(LoanBook(spark, data_dir)).group_importance()


def loan_top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increase each loan's predicted risk under the champion model."""
    return _explain_champion(LoanBook(spark, data_dir)).top_reasons(_LOAN_KEY, 3)
