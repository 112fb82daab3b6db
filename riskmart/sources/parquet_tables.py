"""A folder of Parquet tables, each a file or a folder named ``<table>.parquet``."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskmart.functions.literals import to_ddl
from riskmart.sources.arrivals import create_file_stream_reader


@dataclass(frozen=True)
class ParquetTables:
    """Batch and streaming reader for Parquet tables with explicit schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        # The file stream source only accepts a single file as a glob pattern, so wrap the name in braces.
        return create_file_stream_reader(self.spark, columns).parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )
