"""Index the months in each delivered file, so that ingesting one month doesn't scan the full history."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from riskmart.functions.literals import to_ddl
from riskmart.functions.parsing import is_month_start
from riskmart.months import Months
from riskmart.sources.csv_files import Extracts, get_extract_path
from riskmart.sources.folders import Folder
from riskmart.sources.local import create_local_dataframe
from riskmart.sources.schemas import Source

_INDEX_COLUMNS = {
    "path": "string",
    "size": "bigint",
    "changed_at": "bigint",
    "months": "array<date>",
}
_GLOB_CHARACTERS = re.compile(r"[*?\[\]{}\\]")
_SCHEME_AND_HOST = re.compile(r"^[\w+.-]+:(//[^/]*)?")


@dataclass(frozen=True)
class DeliveryIndex:
    """An append-only index for each source, with one row per delivered file. Modified files are treated as new."""

    spark: SparkSession
    path: str

    @contextmanager
    def reading(
        self, extracts: Extracts, source: Source, months: Months
    ) -> Iterator[DataFrame]:
        """Yield the rows of files that are new or contain any of ``months``. Consume them fully and exactly once.

        An ``Observation`` collects the months in new files during that read, so indexing needs no extra scan.
        """
        index = self._months_by_file(source)
        all_files = Folder(
            self.spark, get_extract_path(extracts.folder, source)
        ).data_files()
        files = [
            (path, size, changed_at) for path, size, changed_at in all_files if size
        ]
        files_to_read = [
            file
            for file in files
            if months is None or file not in index or index[file] & set(months)
        ]
        if not files_to_read or months is not None and not months:
            yield create_local_dataframe(self.spark, [], source.raw_columns)
            return
        df = extracts.read(
            self.spark,
            source,
            [_GLOB_CHARACTERS.sub(r"\\\g<0>", file[0]) for file in files_to_read],
        )
        if not (new_files := [file for file in files_to_read if file not in index]):
            yield df
            return
        month_expr = f"IF({is_month_start('snapshot_date')}, try_cast(snapshot_date AS date), NULL)"
        observation = Observation()
        with_uri_df = df.withColumn("uri", col("_metadata.file_path"))
        yield with_uri_df.observe(
            observation, expr(f"collect_set(struct(uri, {month_expr})) AS found")
        ).drop("uri")

        months_by_path = {
            _SCHEME_AND_HOST.sub("", file[0]): set() for file in files_to_read
        }
        for uri, month in observation.get["found"]:
            months_by_path[_SCHEME_AND_HOST.sub("", unquote(uri))].add(month)
        entries = [
            (*file, sorted(months_by_path[_SCHEME_AND_HOST.sub("", file[0])] - {None}))
            for file in new_files
        ]
        writer = (
            create_local_dataframe(self.spark, entries, _INDEX_COLUMNS)
            .coalesce(1)
            .write
        )
        writer.mode("append").json(f"{self.path}/{source.name}")

    def _months_by_file(self, source: Source) -> dict[tuple[str, int, int], set]:
        folder = Folder(self.spark, f"{self.path}/{source.name}")
        entries = (
            self.spark.read.json(folder.path, to_ddl(_INDEX_COLUMNS)).collect()
            if folder.exists()
            else []
        )
        return {entry[:3]: set(entry.months) for entry in entries}
