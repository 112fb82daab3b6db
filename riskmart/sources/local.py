"""Create DataFrames from small driver-side data, such as a calendar or model parameters."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskmart.functions.literals import to_ddl


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from tuples in column order or mappings keyed by column name. Missing keys become nulls.

    Converting through Arrow embeds the rows in the query plan, so the optimizer knows their size and no
    Python worker has to start.
    """
    schema = StructType.fromDDL(to_ddl(columns))
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
