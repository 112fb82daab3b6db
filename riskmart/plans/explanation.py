"""Report feature importance for the champion model."""

from datetime import date

from pyspark.sql import DataFrame

from riskmart.functions.literals import literal
from riskmart.models.explanation import Explanation
from riskmart.models.inputs import MODEL_INPUTS
from riskmart.plans.mart import DataMart
from riskmart.scratch import checkpoint
from riskmart.sources.csv_files import write_csv


def checkpoint_explanation_population(
    features: DataFrame, start_date: date
) -> DataFrame:
    """Checkpoint the loans originated on or after ``start_date``, excluding those with zero-filled clickstream."""
    population = features.filter(
        f"snapshot_date >= {literal(start_date)} AND has_clickstream_history"
    )
    return checkpoint(population.selectExpr("loan_id", "snapshot_date", *MODEL_INPUTS))


def publish_importance(mart: DataMart, explanation: Explanation) -> DataFrame:
    """Write feature importances to CSV and return them. Raises if any loan's contributions fail the additivity check."""
    importance = checkpoint(explanation.checked().importance())
    write_csv(
        importance.orderBy("driver_rank"),
        f"{mart.root}/reports/feature_drivers.csv",
        gzipped=False,
    )
    return importance


def explain_champion(mart: DataMart, start_date: date) -> DataFrame:
    """Publish the latest champion model's feature importances for loans scored since ``start_date``."""
    population = checkpoint_explanation_population(mart.features.read(), start_date)
    return publish_importance(
        mart, Explanation.of(population, mart.champions().latest())
    )
