"""Helpers for building and inspecting small test DataFrames and models."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from riskmart.models.model import LOGISTIC, CreditModel, ModelInput
from riskmart.sources.local import create_local_dataframe
from riskmart.sources.schemas import Source


def month(number: int) -> date:
    """Return the first day of month ``number``, where 1 is January 2024."""
    return date(2024 + (number - 1) // 12, (number - 1) % 12 + 1, 1)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Rows under a flat schema such as ``"label int, score double"``."""
    return create_local_dataframe(
        spark, rows, dict(column.split() for column in schema.split(", "))
    )


def make_source_df(
    spark: SparkSession, source: Source, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a raw source DataFrame from partial rows. The month defaults to January 2024 and other values to null."""
    defaults = {"snapshot_date": "2024-01-01", "received_on": date(2024, 1, 2)}
    return create_local_dataframe(
        spark, [defaults | dict(row) for row in rows], source.raw_columns
    )


def collect_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset for order-independent comparison."""
    return Counter(map(repr, df.collect()))


def data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def plain_input(feature: str, coefficient: float | None = None) -> ModelInput:
    """Create a model input that preprocessing leaves unchanged."""
    return ModelInput(feature, False, None, None, 0.0, None, None, coefficient)


def make_single_feature_model(
    version: str, train_date: date, coefficient: float = 1.0, auc_test: float = 0.8
) -> CreditModel:
    inputs = (plain_input("age", coefficient),)
    return CreditModel(
        version,
        LOGISTIC,
        0.0,
        inputs,
        train_date=train_date,
        results={"auc_test": auc_test},
    )
