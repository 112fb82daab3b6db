"""Run this package's NumPy code on the executors, a bounded piece of data at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from riskmart.executors import ship_package
from riskmart.session import apply_runtime_settings

# Arrays with eight bytes for each byte of this much text still fit a processor's cache.
CHUNK_BYTES = 1 << 17

Batches = Iterable[pa.RecordBatch]


def in_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``chunk_bytes`` in their ``text`` column. No row is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 64
        for start, end in pairwise(run_bounds(np.cumsum(sizes) // chunk_bytes)):
            yield batch.slice(start, end - start)
        # Workers outlive their tasks, and both allocators would keep the most that any task ever needed.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def in_whole_groups(
    batches: Batches, keys: Sequence[str], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Like `in_chunks` for rows sorted by the integer ``keys``, but never between rows with equal keys."""
    pending, open_group = [], None
    for chunk in in_chunks(batches, chunk_bytes):
        columns = [chunk[key].to_numpy() for key in keys]
        last_start = run_bounds(*columns)[-2]
        last_group = [column[-1] for column in columns]
        if last_group != open_group and (pending or last_start):
            yield pa.concat_batches([*pending, chunk.slice(0, last_start)])
            pending = []
        pending.append(chunk.slice(last_start))
        open_group = last_group
    if pending:
        yield pa.concat_batches(pending)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and after these the number of rows."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_bound)


def map_chunks(
    rows: DataFrame,
    function: Callable[..., Sequence],
    schema: str,
    chunking: Callable[[Batches], Batches] = in_chunks,
    **arguments,
) -> DataFrame:
    """Apply ``function(chunk, **arguments)``, which returns the columns of ``schema``, to all chunks of ``rows``."""
    ship_package(apply_runtime_settings(rows.sparkSession))
    columns = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(columns)

    def each_chunk(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunking(batches):
            yield pa.record_batch(
                list(function(chunk, **arguments)), schema=arrow_schema
            )

    each_chunk.__name__ = function.__name__.lstrip("_")
    return rows.mapInArrow(each_chunk, columns)


def make_text_udf(
    function: Callable[..., Sequence], data_type: str, **arguments
) -> Callable[[Column | str], Column]:
    """``function(texts, **arguments)``, which returns a value per text, as a function of a column. Null is empty."""
    ship_package(apply_runtime_settings(SparkSession.active()))
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def each_batch(texts: pa.Array) -> pa.Array:
        chunks = in_chunks(pa.table({"text": pc.fill_null(texts, "")}).to_batches())
        values = [
            pa.array(function(chunk["text"], **arguments), arrow_type)
            for chunk in chunks
        ]
        return pa.chunked_array(values, arrow_type).combine_chunks()

    each_batch.__name__ = function.__name__.lstrip("_")
    return arrow_udf(each_batch, data_type)
