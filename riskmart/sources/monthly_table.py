"""A file-based table partitioned by month."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from riskmart.concurrency import map_concurrently
from riskmart.functions.literals import to_ddl
from riskmart.months import Months, filter_by_months, shift_months
from riskmart.sources import csv_files
from riskmart.sources.folders import Folder
from riskmart.sources.local import create_local_dataframe

_READ_OPTIONS = {
    "parquet": {},
    "csv": csv_files.READ_OPTIONS,
    "json": {"mode": "FAILFAST"},
}
_WRITE_OPTIONS = {"parquet": {}, "csv": csv_files.WRITE_OPTIONS, "json": {}}


@dataclass(frozen=True)
class MonthlyTable:
    """Parquet, CSV or JSON files partitioned by a date column.

    The schema is explicit, so reading a table or partition with no rows returns an empty DataFrame instead of failing.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    file_format: str = "parquet"
    month_column: str = "snapshot_date"

    def read(self, months: Months = None) -> DataFrame:
        """Read the partitions for ``months``, or all by default. Files in other partitions are not listed."""
        months_to_read = [
            month for month in self.stored_months() if months is None or month in months
        ]
        if not months_to_read:
            return create_local_dataframe(self.spark, [], self.columns)
        paths = (
            [self.path]
            if months is None
            else [f"{self.path}/{self._folder_of(month)}" for month in months_to_read]
        )
        reader = self.spark.read.options(
            basePath=self.path, **_READ_OPTIONS[self.file_format]
        )
        return reader.load(paths, self.file_format, to_ddl(self.columns)).selectExpr(
            *self.columns
        )

    def read_up_to(self, cutoff: date) -> DataFrame:
        """Read the partitions dated on or before ``cutoff``, for a point-in-time view."""
        return self.read([month for month in self.stored_months() if month <= cutoff])

    def read_lookback(self, month: date, num_months: int) -> DataFrame:
        """Read the ``num_months`` calendar months strictly before ``month``. Gaps do not extend the window."""
        return self.read(shift_months([month], range(-num_months, 0)))

    def stored_months(self) -> list[date]:
        """List the months that have a partition, including empty ones."""
        prefix = f"{self.month_column}="
        names = Folder(self.spark, self.path).names()
        return sorted(
            date.fromisoformat(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        )

    def replace(
        self, rows: DataFrame, months: Months = None, *, regroup: bool = True
    ) -> None:
        """Overwrite the partitions for ``months`` with the matching ``rows``, leaving other partitions untouched.

        A requested month with no rows becomes an empty partition. With ``months=None``, the months present in
        ``rows`` are overwritten. Pass ``regroup=False`` to avoid a shuffle when each task already holds few
        months, e.g. when ``rows`` is read directly from another monthly table.
        """
        folder = Folder(self.spark, self.path)
        target_partitions = [self._folder_of(month) for month in months or ()]
        existing_partitions = set(folder.names()) if target_partitions else set()
        old_files = {
            name: folder.any_data_file(name)
            for name in target_partitions
            if name in existing_partitions
        }

        rows = filter_by_months(rows, months, self.month_column).selectExpr(
            *self.columns
        )
        self._writer(self._grouped(rows) if regroup else rows).partitionBy(
            self.month_column
        ).save(self.path)

        # Dynamic overwrite only replaces partitions that received rows. Any that still has its old file is stale.
        stale_partitions = [
            name for name, file in old_files.items() if file and folder.holds(file)
        ]
        map_concurrently(self.spark, self._write_no_rows, stale_partitions)
        for name in set(target_partitions) - existing_partitions:
            folder.make(name)

    def append_batch(
        self, rows: DataFrame, batch_no: int, *, regroup: bool = True
    ) -> None:
        """Append a micro-batch to its month partitions idempotently: a replayed batch overwrites its earlier output.

        See ``replace`` for ``regroup``.
        """
        rows = rows.selectExpr(*self.columns)
        batch_df = (self._grouped(rows) if regroup else rows).withColumn(
            "batch_no", lit(batch_no)
        )
        self._writer(batch_df).partitionBy(self.month_column, "batch_no").save(
            self.path
        )

    def months_of_batch(self, batch_no: int) -> list[date]:
        """List the months that the given batch appended rows to."""
        folder = Folder(self.spark, self.path)
        return [
            month
            for month in self.stored_months()
            if folder.holds(f"{self._folder_of(month)}/batch_no={batch_no}")
        ]

    def batches_of(self, month: date) -> list[int]:
        """List the batch numbers stored in the partition for ``month``."""
        names = Folder(self.spark, f"{self.path}/{self._folder_of(month)}").names()
        return [
            int(name.removeprefix("batch_no="))
            for name in names
            if name.startswith("batch_no=")
        ]

    def read_numbered(self, months: Months = None) -> DataFrame:
        """Read the appended rows for ``months``, including the ``batch_no`` column."""
        return replace(self, columns={**self.columns, "batch_no": "bigint"}).read(
            months
        )

    def replace_batches(self, rows: DataFrame, month: date, batch_no: int) -> None:
        """Overwrite the partition for ``month`` with a single batch containing the matching ``rows``."""
        batch_df = filter_by_months(rows, [month], self.month_column).selectExpr(
            *self.columns, f"{batch_no} AS batch_no"
        )
        writer = self._writer(batch_df.drop(self.month_column)).option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("batch_no").save(f"{self.path}/{self._folder_of(month)}")

    def _folder_of(self, month: date) -> str:
        return f"{self.month_column}={month.isoformat()}"

    def _grouped(self, rows: DataFrame) -> DataFrame:
        """Rebalance by month to write fewer, evenly sized files. Spark splits large months across tasks."""
        return rows.hint("rebalance", self.month_column)

    def _write_no_rows(self, month_folder: str) -> None:
        empty_df = create_local_dataframe(self.spark, [], self.columns).drop(
            self.month_column
        )
        self._writer(empty_df).option("partitionOverwriteMode", "static").save(
            f"{self.path}/{month_folder}"
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        options = {
            "partitionOverwriteMode": "dynamic",
            **_WRITE_OPTIONS[self.file_format],
        }
        return rows.write.format(self.file_format).mode("overwrite").options(**options)
