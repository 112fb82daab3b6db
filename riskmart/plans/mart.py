"""Data mart layout: defines every table stored under a single root directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskmart.models.bank import ModelBank
from riskmart.models.champions import Champions
from riskmart.models.decision_log import DecisionLog
from riskmart.monitoring.performance import (
    PERFORMANCE_ALERT_COLUMNS,
    PERFORMANCE_COLUMNS,
)
from riskmart.monitoring.stability import STABILITY_ALERT_COLUMNS, STABILITY_COLUMNS
from riskmart.months import Months
from riskmart.operators.features import BASE_FEATURE_COLUMNS, FEATURE_COLUMNS
from riskmart.operators.labels import LABEL_COLUMNS, aggregate_duplicate_labels
from riskmart.plans.progress import ProgressLog
from riskmart.session import apply_runtime_settings
from riskmart.sources.deliveries import DeliveryIndex
from riskmart.sources.monthly_table import MonthlyTable
from riskmart.sources.schemas import FINANCIALS, ISSUED_SCORES, SOURCES, Source

_QUARANTINE_COLUMNS = {
    "loan_id": "string",
    "customer_id": "string",
    "snapshot_date": "date",
    "problem": "string",
}


class DataMart:
    """A medallion data mart: raw extracts in bronze, typed data in silver, and model and reporting tables in gold."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_runtime_settings(spark)
        self.root = root.rstrip("/")

        self.bronze = {
            source: self.table(f"bronze/{source.subject}", source.bronze_columns, "csv")
            for source in SOURCES
        }
        self.silver = {
            source: self.table(f"silver/{source.subject}", source.silver_columns)
            for source in SOURCES
        }
        self.labels = self.table("gold/label_store", LABEL_COLUMNS)
        self.features = self.table("gold/feature_store", FEATURE_COLUMNS)

        self.lenient_financials = self.table(
            "silver/financials_lenient", FINANCIALS.silver_columns
        )
        self.base_features = self.table("gold/feature_store_base", BASE_FEATURE_COLUMNS)

        self.bank = ModelBank(spark, f"{self.root}/models/bank")
        self.decisions = DecisionLog(spark, f"{self.root}/models/decisions")
        self.predictions = self.table("gold/predictions", ISSUED_SCORES)
        self.quarantine = self.table("gold/quarantine", _QUARANTINE_COLUMNS)

        self.stability = self.table("monitoring/stability", STABILITY_COLUMNS)
        self.performance = self.table("monitoring/performance", PERFORMANCE_COLUMNS)
        self.stability_alerts = self.table(
            "monitoring/alerts/stability", STABILITY_ALERT_COLUMNS, "json"
        )
        self.performance_alerts = self.table(
            "monitoring/alerts/performance", PERFORMANCE_ALERT_COLUMNS, "json"
        )

        self.progress = ProgressLog(spark, f"{self.root}/progress")
        self.deliveries = DeliveryIndex(spark, f"{self.root}/deliveries")

    def table(
        self,
        name: str,
        columns: Mapping[str, str],
        file_format: str = "parquet",
        month_column: str = "snapshot_date",
    ) -> MonthlyTable:
        """Return the monthly table at the path ``name``, relative to the mart root."""
        return MonthlyTable(
            self.spark, f"{self.root}/{name}", columns, file_format, month_column
        )

    @property
    def data_tables(self) -> dict[str, MonthlyTable]:
        """The ten tables built by a backfill, keyed by the table names used in reports."""
        return {
            **{
                f"bronze_{source.subject}": table
                for source, table in self.bronze.items()
            },
            **{
                f"silver_{source.subject}": table
                for source, table in self.silver.items()
            },
            "gold_label_store": self.labels,
            "gold_feature_store": self.features,
        }

    def read_silver(self) -> dict[Source, DataFrame]:
        return {source: table.read() for source, table in self.silver.items()}

    def read_outcomes(self, months: Months = None) -> DataFrame:
        """Read the labels for training and monitoring joins, with duplicates aggregated into counts."""
        return aggregate_duplicate_labels(self.labels.read(months))

    def champions(self) -> Champions:
        return Champions.from_log(self.decisions.promoting_lines(), self.bank.read())
