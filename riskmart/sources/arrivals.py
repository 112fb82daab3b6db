"""File stream source that processes files in arrival order."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from riskmart.functions.literals import to_ddl

# Cap the micro-batch size so that a failure while processing a large backlog loses only one batch of work.
MAX_BYTES_PER_BATCH = 512 * 1024**3


def create_file_stream_reader(
    spark: SparkSession, columns: Mapping[str, str]
) -> DataStreamReader:
    """Create a stream reader with an explicit schema. The caller supplies the format and path."""
    return spark.readStream.schema(to_ddl(columns)).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
