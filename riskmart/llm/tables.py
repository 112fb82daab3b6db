"""Document joins and running totals that avoid unnecessary text shuffles and hot-key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from riskmart.operators.joins import join_splitting_hot_keys, split_by_possible_match

DOC_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_ROWS_PER_SLICE = 100_000


def text_or_empty() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def doc_key() -> Column:
    """Build the document join key. It is never null and distinguishes different texts with the same id."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias("doc")


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with temporary columns. Select ``row.*`` to unpack."""
    return struct(df["*"]).alias("row")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions, before AQE coalescing."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def join_facts(
    df: DataFrame, facts: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join (``left`` or ``inner``) wide rows to checkpointed ``facts``, shuffling only the rows that may match."""
    candidates, unmatched = split_by_possible_match(df, facts, [key])
    joined = join_splitting_hot_keys(candidates, facts, [key], how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def drop_duplicate_docs(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Drop the documents listed in ``duplicates``, which must be checkpointed and have ``doc`` and ``one_stays``.

    ``one_stays`` flags a key shared by several rows of which one is kept: the row whose JSON sorts first.
    """
    flagged = join_facts(docs.select(doc_key(), row_struct(docs)), duplicates, "doc")
    tied = join_facts(
        docs.select(doc_key(), row_struct(docs)),
        duplicates.filter("one_stays"),
        "doc",
        "inner",
    )
    deduplicated = tied.groupBy("doc").agg(min_by("row", to_json("row")).alias("row"))
    return (
        flagged.filter(isnull("one_stays"))
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def with_running_totals(
    df: DataFrame, group_col: str, id_cols: Sequence[str], amount: Column, seed: int = 0
) -> DataFrame:
    """Add ``before``, the exclusive running total of ``amount`` per group, ordered by a seeded hash of ``id_cols``.

    Rows are partitioned into slices by the leading bits of the hash. Each slice is summed independently and then
    offset by the totals of the preceding slices, so a group of any size is spread over many tasks. The number
    of slices does not affect the result. ``df`` must be checkpointed and ``group_col`` must not contain nulls.
    """
    slice_bits = max(8, (df.count() // _ROWS_PER_SLICE).bit_length())
    sort_key = xxhash64(lit(seed), *id_cols)
    sliced = df.withColumns(
        {
            "place": sort_key,
            "slice": shiftright(sort_key, 64 - slice_bits),
            "amount": amount,
        }
    )

    def sum_preceding(window) -> Column:
        return F.sum("amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("amount")

    slice_totals = sliced.groupBy(group_col, "slice").agg(
        F.sum("amount").alias("amount")
    )
    offset = sum_preceding(Window.partitionBy(group_col).orderBy("slice"))
    slice_offsets = slice_totals.select(group_col, "slice", offset.alias("shift"))
    slice_running_total = sum_preceding(
        Window.partitionBy(group_col, "slice").orderBy("place", *id_cols)
    )
    joined = sliced.join(slice_offsets.hint("merge"), [group_col, "slice"])
    return joined.select(
        *df.columns, (col("shift") + slice_running_total).alias("before")
    )
