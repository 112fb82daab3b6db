"""Join helpers for skewed keys and large inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from riskmart.scratch import checkpoint

# Per-group statistics take a few hundred bytes per row, so this caps a broadcast at tens of megabytes.
BROADCAST_ROW_LIMIT = 100_000

# A key filter is broadcast as at most this many rows of two longs, regardless of input size.
_BIT_FILTER_WORDS = 1 << 18


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, for data that grows with the loan book.

    Without the hint, Spark relies on compressed file sizes, which greatly underestimate the data size.
    """
    return df.hint("merge")


def join_splitting_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` so that adaptive query execution (AQE) can split skewed partitions across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was just
    aggregated or joined on the same keys keeps its partitioning, which disables the optimization. Adding a
    key hash to the join keys forces a shuffle on each side. It also makes the sorts cheaper, because IDs
    with a common prefix are slow to compare.
    """
    key_hash = f"xxhash64({', '.join(keys)}) AS key_hash"
    hashed_left = left.selectExpr("*", key_hash)
    hashed_right = right.selectExpr("*", key_hash)
    return hashed_left.join(
        hint_sort_merge(hashed_right), ["key_hash", *keys], how
    ).drop("key_hash")


def split_by_possible_match(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``other`` on ``keys`` and rows that cannot.

    Uses a fixed-size, single-hash Bloom filter. With many millions of keys it saturates and false positives increase.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod({key_hash}, {_BIT_FILTER_WORDS})"
    bit_mask = f"shiftleft(1L, int(shiftrightunsigned({key_hash}, 58)))"
    key_filter = other.groupBy(expr(f"{word_index} AS filter_word")).agg(
        expr(f"bit_or({bit_mask}) AS filter_bits")
    )
    probed = df.join(broadcast(key_filter), expr(f"{word_index} = filter_word"), "left")
    is_set = f"coalesce(filter_bits, 0) & {bit_mask} != 0"
    return tuple(
        probed.filter(predicate).drop(*key_filter.columns)
        for predicate in (is_set, f"NOT ({is_set})")
    )


def broadcast_if_small(
    statistics: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Checkpoint per-group statistics and add a broadcast hint if they have at most ``row_limit`` rows.

    Larger inputs fall back to a shuffle join.
    """
    checkpointed = checkpoint(statistics)
    return (
        broadcast(checkpointed) if checkpointed.count() <= row_limit else checkpointed
    )
