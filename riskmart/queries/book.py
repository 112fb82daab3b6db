"""Access to a lender's tables in a single directory, and the reporting period used by the queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskmart.concurrency import map_concurrently, run_concurrently
from riskmart.functions.literals import literal
from riskmart.models.champions import Champions
from riskmart.months import month_range
from riskmart.operators.cleaning import clean, filter_valid_month_rows
from riskmart.operators.features import build_weighted_feature_store, feature_store
from riskmart.operators.labels import aggregate_duplicate_labels, build_label_store
from riskmart.operators.training_set import build_labelled_loans, training_set
from riskmart.plans.mart import DataMart
from riskmart.scratch import create_scratch_folder
from riskmart.session import apply_runtime_settings
from riskmart.sources.csv_files import get_extract_path, write_csv
from riskmart.sources.parquet_tables import ParquetTables
from riskmart.sources.schemas import (
    ISSUED_SCORES,
    LOANS,
    MODEL_BANK,
    PROMOTION_LOG,
    SOURCES,
    Source,
)

FIRST_MONTH = date(2023, 1, 1)
RUN_DATE = date(2024, 12, 1)
ALL_MONTHS = month_range(FIRST_MONTH, RUN_DATE)

# The first run with three labelled cohorts, one for each split.
FIRST_TRAINING = date(2023, 9, 1)
TRAINING_RUNS = month_range(FIRST_TRAINING, RUN_DATE)


class LoanBook:
    """The four raw source tables, plus ``issued_scores``, ``model_bank`` and ``promotion_log``.

    Derived tables are evaluated lazily from the sources. Nothing is written or cached until a mart is created.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_runtime_settings(spark)
        self.tables = ParquetTables(spark, data_dir)

    def raw(self, source: Source) -> DataFrame:
        return self.tables.read(source.name, source.raw_columns)

    def arriving(self, source: Source) -> DataFrame:
        """Read a source's files as a streaming DataFrame."""
        return self.tables.stream(source.name, source.raw_columns)

    def bronze(self, source: Source) -> DataFrame:
        return filter_valid_month_rows(self.raw(source))

    def silver(self, source: Source) -> DataFrame:
        return clean(source, self.bronze(source))

    def all_silver(self) -> dict[Source, DataFrame]:
        return {source: self.silver(source) for source in SOURCES}

    def labels(self) -> DataFrame:
        return build_label_store(self.silver(LOANS))

    def outcomes(self) -> DataFrame:
        """Return labels with duplicates collapsed into counts, for queries that only aggregate the joined rows."""
        return aggregate_duplicate_labels(self.labels())

    def features(self) -> DataFrame:
        return feature_store(self.all_silver())

    def counted_features(self) -> DataFrame:
        return build_weighted_feature_store(self.all_silver())

    def labelled(self, run_date: date | None = RUN_DATE) -> DataFrame:
        return build_labelled_loans(self.features(), self.outcomes(), run_date)

    def training_set(self) -> DataFrame:
        return training_set(self.features(), self.outcomes(), RUN_DATE)

    def training_rows(self) -> DataFrame:
        """Return the training set with duplicate rows preserved, for queries with row-level output."""
        return training_set(self.features(), self.labels(), RUN_DATE)

    def scores(self) -> DataFrame:
        return self.tables.read("issued_scores", ISSUED_SCORES)

    def arriving_scores(self) -> DataFrame:
        return self.tables.stream("issued_scores", ISSUED_SCORES)

    def bank(self) -> DataFrame:
        return self.tables.read("model_bank", MODEL_BANK)

    def promotion_log(self) -> DataFrame:
        return self.tables.read("promotion_log", PROMOTION_LOG)

    def champions(self) -> Champions:
        return Champions.from_log(self.promotion_log(), self.bank())

    def export_extracts(self, sources: Sequence[Source] = SOURCES) -> str:
        """Export all raw source rows as CSV extracts for the ingestion jobs and return the output directory."""
        extracts_dir = create_scratch_folder(self.spark, "extracts")
        map_concurrently(
            self.spark,
            lambda source: write_csv(
                self.raw(source), get_extract_path(extracts_dir, source)
            ),
            sources,
        )
        return extracts_dir

    def mart(self, *table_names: str, before: date = date.max) -> DataMart:
        """Create a scratch mart and populate the named tables with rows dated earlier than ``before``.

        Valid table names are ``labels``, ``features``, ``predictions``, ``bank`` and ``decisions``.
        """
        mart = DataMart(self.spark, create_scratch_folder(self.spark, "mart"))

        def filter_before_cutoff(
            df: DataFrame, date_column: str = "snapshot_date"
        ) -> DataFrame:
            return df.filter(f"{date_column} < {literal(before)}")

        loaders = {
            "labels": lambda: mart.labels.replace(filter_before_cutoff(self.labels())),
            "features": lambda: mart.features.replace(
                filter_before_cutoff(self.features())
            ),
            "predictions": lambda: mart.predictions.replace(
                filter_before_cutoff(self.scores())
            ),
            "bank": lambda: mart.bank.save_rows(
                filter_before_cutoff(self.bank(), "train_date")
            ),
            "decisions": lambda: mart.decisions.record(
                filter_before_cutoff(self.promotion_log(), "run_date")
            ),
        }
        run_concurrently(self.spark, *(loaders[name] for name in table_names))
        return mart
