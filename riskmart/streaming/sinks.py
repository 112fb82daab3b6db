"""Exactly-once streaming sinks for tables partitioned by month."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskmart.errors import DataCheckError
from riskmart.functions.literals import to_ddl, literal
from riskmart.months import get_distinct_months
from riskmart.operators.joins import split_by_possible_match
from riskmart.operators.unions import union_with_table_name
from riskmart.plans.mart import DataMart
from riskmart.scratch import checkpoint
from riskmart.sources.folders import Folder
from riskmart.sources.local import create_local_dataframe
from riskmart.sources.monthly_table import MonthlyTable

BatchHandler = Callable[[DataFrame, int], None]

# Takes each feed's rows (tagged with their ``batch_no``), the months they cover, and the current batch number.
FeedsHandler = Callable[[Mapping[str, DataFrame], Sequence[date], int], None]

# Merges the existing rows of the affected month partitions with a batch and returns the partitions' new contents.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Compaction interval in batches. Each month with at least a quarter this many batches is compacted into one batch.
BATCHES_PER_COMPACTION = 64

_JOURNAL_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def upsert_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts batch rows into the existing rows by ``keys``."""
    return lambda existing_df, updates_df: existing_df.join(
        updates_df, list(keys), "left_anti"
    ).unionByName(updates_df)


def get_incremental_join_inputs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], batch_no: int
) -> list[tuple[DataFrame, ...]]:
    """Return two (left, right) pairs whose joins on ``keys`` produce each of the batch's new matches exactly once.

    Rows from earlier batches are filtered before the shuffle to those that may match a join key in this batch.
    """
    new_left, new_right = (
        rows.filter(f"batch_no = {batch_no}") for rows in (left, right)
    )
    old_left, _ = split_by_possible_match(
        left.filter(f"batch_no < {batch_no}"), new_right, keys
    )
    candidate_right, _ = split_by_possible_match(right, new_left, keys)
    return [
        tuple(rows.drop("batch_no") for rows in sides)
        for sides in ((new_left, candidate_right), (old_left, new_right))
    ]


def await_streams(streams: Sequence[StreamingQuery]) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    running = list(streams)
    try:
        while running:
            running = [stream for stream in running if not stream.awaitTermination(1)]
    finally:
        for stream in running:
            stream.stop()


@dataclass(frozen=True)
class StreamJob:
    """A named streaming job with its own checkpoint and state directory in the data mart."""

    mart: DataMart
    name: str
    every: str | None = None

    @property
    def folder(self) -> str:
        return f"{self.mart.root}/streams/{self.name}"

    def start(
        self,
        rows: DataFrame,
        handler: BatchHandler,
        owned_tables: Sequence[MonthlyTable],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the stream and pass each micro-batch to ``handler``, which must be idempotent.

        Without a checkpoint the stream reads its source from the beginning, so ``owned_tables`` must be empty.
        """
        spark = self.mart.spark
        if not Folder(spark, self.folder).holds("checkpoint"):
            for table in owned_tables:
                if table.stored_months():
                    raise DataCheckError(
                        f"{table.path} holds data that the stream {self.name} did not write"
                    )

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            if output_mode != "append":
                # State is committed only if the batch is read in full, which a handler's plan might optimize away.
                batch_df = checkpoint(batch_df)
            # The stream's session may have AQE disabled. A union runs in its left side's session, here the mart's.
            handler(
                create_local_dataframe(spark, [], dict(batch_df.dtypes)).unionByName(
                    batch_df
                ),
                batch_no,
            )

        writer = rows.writeStream.outputMode(output_mode).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()

    def append(
        self, rows: DataFrame, table: MonthlyTable, *, regroup: bool = True
    ) -> StreamingQuery:
        """Append each row to its month partition of ``table``. If ``regroup`` is false, write without a shuffle."""
        return self.start(rows, self.appender(table, regroup=regroup), [table])

    def appender(
        self,
        table: MonthlyTable,
        combine: Callable[[DataFrame], DataFrame] = _identity,
        *,
        regroup: bool = True,
    ) -> BatchHandler:
        """Return a handler that appends each batch to ``table`` as new files, so cost scales with the batch size.

        Periodically, it first compacts the month partitions that have many batches, applying ``combine`` to their rows.
        """

        def append_batch(batch_df: DataFrame, batch_no: int) -> None:
            if batch_no and batch_no % BATCHES_PER_COMPACTION == 0:
                months_to_compact = [
                    m
                    for m in table.stored_months()
                    if 4 * len(table.batches_of(m)) >= BATCHES_PER_COMPACTION
                ]
                existing_df = (
                    table.read_numbered(months_to_compact)
                    .filter(f"batch_no < {batch_no}")
                    .drop("batch_no")
                )
                compacted_df = self._journalled(
                    table,
                    batch_no,
                    combine(existing_df).hint("rebalance", table.month_column),
                )
                for month in get_distinct_months(compacted_df, table.month_column):
                    table.replace_batches(compacted_df, month, batch_no - 1)
            table.append_batch(batch_df, batch_no, regroup=regroup)

        return append_batch

    def gather(
        self,
        feeds: Mapping[str, DataFrame],
        handler: FeedsHandler,
        owned_tables: Sequence[MonthlyTable],
    ) -> StreamingQuery:
        """Store several streams by month, and call ``handler`` with all stored rows of the months each batch affects.

        This replaces a stream-stream join. Without a watermark, that join would hold every row in the state store
        indefinitely and process each hot key in a single task. Here old months stay in files, and the handler runs
        a regular batch join whose skewed partitions Spark can split.
        """
        rows = union_with_table_name(feeds, "feed")
        history_table = MonthlyTable(
            self.mart.spark, f"{self.folder}/rows", dict(rows.dtypes)
        )
        append_history = self.appender(history_table)

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            append_history(batch_df, batch_no)
            if months := history_table.months_of_batch(batch_no):
                history_df = history_table.read_numbered(months)
                feed_dfs = {
                    name: history_df.filter(f"feed = {literal(name)}").selectExpr(
                        *feed.columns, "batch_no"
                    )
                    for name, feed in feeds.items()
                }
                handler(feed_dfs, months, batch_no)

        return self.start(rows, process_batch, [history_table, *owned_tables])

    def upserter(self, table: MonthlyTable, merge: MergeFunction) -> BatchHandler:
        """Return a handler that merges each checkpointed batch into the affected partitions of a small ``table``."""

        def upsert_batch(updates_df: DataFrame, batch_no: int) -> None:
            if months := get_distinct_months(updates_df, table.month_column):
                table.replace(
                    self._journalled(
                        table, batch_no, merge(table.read(months), updates_df)
                    ),
                    regroup=False,
                )

        return upsert_batch

    def _journalled(
        self, table: MonthlyTable, batch_no: int, rows: DataFrame
    ) -> DataFrame:
        """Write ``rows`` to a write-ahead journal, once per batch, and return the journaled copy.

        The rows are derived from the table they will overwrite. If the job stops during the overwrite, the retry
        recovers from the journal instead of reading a partially written table.
        """
        journal = Folder(
            self.mart.spark, f"{self.folder}/journal/{table.path.rpartition('/')[2]}"
        )
        if not (journal.holds(f"batch_no={batch_no}") and journal.holds("_SUCCESS")):
            writer = rows.selectExpr(
                *table.columns, f"{batch_no} AS batch_no"
            ).write.partitionBy("batch_no")
            writer.mode("overwrite").options(**_JOURNAL_OPTIONS).parquet(journal.path)
        return (
            self.mart.spark.read.schema(to_ddl(table.columns))
            .parquet(journal.path)
            .selectExpr(*table.columns)
        )
