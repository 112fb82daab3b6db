"""Read and write RFC 4180 CSV files with a header row."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskmart.errors import DataCheckError, MissingSourceError
from riskmart.functions.literals import to_ddl
from riskmart.sources.arrivals import create_file_stream_reader
from riskmart.sources.folders import Folder
from riskmart.sources.schemas import SOURCES, Source

# Quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# CSV is several times larger than columnar data. The fastest gzip level saves most of that, and any tool can read it.
_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Empty strings are written like nulls, so both read back as null. Files are capped so one task can read each quickly.
WRITE_OPTIONS = {
    **_DIALECT,
    **_COMPRESSION,
    "emptyValue": "",
    "maxRecordsPerFile": "1000000",
}

# Fields may contain line breaks, so each file is read by a single task unless its source is declared splittable.
# A header that does not match the schema raises an error instead of loading values into the wrong columns.
READ_OPTIONS = {**_DIALECT, "multiLine": "true", "enforceSchema": "false"}


def write_csv(df: DataFrame, path: str, *, gzipped: bool = True) -> None:
    """Write ``df`` as a folder of gzipped or uncompressed CSV files, overwriting existing output."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(
        path, compression="gzip" if gzipped else "none"
    )


def read_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV file or folder. Without ``columns``, Spark infers the schema in an extra pass."""
    reader = spark.read.options(**READ_OPTIONS)
    return (
        reader.csv(path, schema=to_ddl(columns))
        if columns
        else reader.csv(path, inferSchema=True)
    )


def get_extract_path(folder: str, source: Source) -> str:
    """Return the path of a source's extract, ``<name>.csv``, which may be a file or a folder of files."""
    return f"{folder}/{source.name}.csv"


@dataclass(frozen=True)
class Extracts:
    """The landing folder for source extracts.

    Sources listed in ``splittable`` must have one line per row, which lets Spark split their files across tasks.
    """

    folder: str
    splittable: Collection[str] = ()

    @classmethod
    def of(cls, extracts: "Extracts | str") -> "Extracts":
        return cls(extracts) if isinstance(extracts, str) else extracts

    def require(self, spark: SparkSession, sources: Sequence[Source]) -> None:
        missing = [
            source.name
            for source in sources
            if not Folder(spark, get_extract_path(self.folder, source)).names()
        ]
        if missing:
            raise MissingSourceError(
                f"no extract in {self.folder} for: {', '.join(missing)}"
            )

    def read(
        self, spark: SparkSession, source: Source, files: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a source, or only the given ``files``. Raise if a splittable source contains a multiline row."""
        paths = list(files or [get_extract_path(self.folder, source)])
        reader = spark.read.options(**READ_OPTIONS)
        if source.name in self.splittable:
            quote_count = """length(value) - length(replace(value, '"'))"""
            if (
                unbalanced_lines := spark.read.text(paths)
                .filter(f"({quote_count}) % 2 = 1")
                .select("_metadata.file_path")
                .take(1)
            ):
                raise DataCheckError(
                    f"{source.name} is declared splittable, but a row of {unbalanced_lines[0][0]} spans lines"
                )
            reader = reader.option("multiLine", "false")
        return reader.csv(paths, schema=to_ddl(source.raw_columns))


def read_extracts(
    spark: SparkSession, extracts: Extracts | str, sources: Sequence[Source] = SOURCES
) -> dict[Source, DataFrame]:
    """Read the raw extract of each source. Fail before reading anything if an extract is missing."""
    extracts = Extracts.of(extracts)
    extracts.require(spark, sources)
    return {source: extracts.read(spark, source) for source in sources}


def stream_extract(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Stream a source's rows as CSV files arrive in its extract folder."""
    return (
        create_file_stream_reader(spark, source.raw_columns)
        .options(**READ_OPTIONS)
        .csv(get_extract_path(folder, source))
    )
