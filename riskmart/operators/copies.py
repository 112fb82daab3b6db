"""Represent duplicate rows as a single row with a frequency weight.

Duplicates count in every statistic and fan out in joins. A loan id that occurs a million times on both sides of
a join would produce a trillion rows, only for them to be aggregated again. To avoid this, one side is collapsed
first, and its ``copies`` column records how many pairs each joined row represents. The exact statistics in this
library use that column as a weight when it is present.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

WEIGHT_COLUMN = "copies"

_EXPLODE_BATCH_SIZE = 1_000_000


def row_weight_expr(rows: DataFrame) -> str:
    """Return SQL for each row's weight: the weight column if present, otherwise 1."""
    return WEIGHT_COLUMN if WEIGHT_COLUMN in rows.columns else "1"


def select_with_weight(rows: DataFrame, *expressions: str) -> DataFrame:
    """Apply ``selectExpr``, keeping the weight column if present."""
    return rows.selectExpr(
        *expressions, *([WEIGHT_COLUMN] if WEIGHT_COLUMN in rows.columns else [])
    )


def collapse(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, storing each distinct row's total weight in ``copies``."""
    columns = [name for name in rows.columns if name != WEIGHT_COLUMN]
    return rows.groupBy(*columns).agg(
        expr(f"{weighted_sum_expr(rows)} AS {WEIGHT_COLUMN}")
    )


def explode_weighted_rows(rows: DataFrame) -> DataFrame:
    """Expand weighted rows back into duplicates. Large weights are batched and repartitioned to avoid skew."""
    batches = rows.selectExpr(
        "*",
        f"explode(sequence(bigint({WEIGHT_COLUMN}), 1L, -{_EXPLODE_BATCH_SIZE}L)) AS copies_left",
    )
    repartitioned = batches.repartition(*rows.columns, "copies_left")
    exploded = repartitioned.selectExpr(
        "*",
        f"explode(array_repeat(0, int(least(copies_left, {_EXPLODE_BATCH_SIZE})))) AS copy",
    )
    return exploded.drop(WEIGHT_COLUMN, "copies_left", "copy")


def weighted_sum_expr(rows: DataFrame, value: str = "1") -> str:
    """Return SQL for the weighted sum of ``value``, or the weighted row count by default."""
    return f"sum(({value}) * {row_weight_expr(rows)})"


def mean(rows: DataFrame, value: str) -> str:
    """Return SQL for the weighted mean of ``value``, which must be non-null."""
    return f"{weighted_sum_expr(rows, value)} / {weighted_sum_expr(rows)}"
