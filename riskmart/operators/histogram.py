"""Exact ranks and quantiles for groups of any size.

Spark's ``percentile`` and a regular window both process a group in a single task, which fails when one month or
model has billions of rows. This module first counts rows per distinct value, which also removes skew from hot values.
The counts are then range-partitioned into slices of roughly equal size. A rank is the running count
within a slice plus the total of the preceding slices, so no task sorts more than one slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, isnull

from riskmart.functions.literals import literal
from riskmart.functions.windows import over, running_window
from riskmart.operators.copies import WEIGHT_COLUMN, row_weight_expr, weighted_sum_expr
from riskmart.operators.unions import union_by_name
from riskmart.scratch import checkpoint

# A sketch's rank error is at most its row count divided by the accuracy. The sample size caps its output rows.
_SKETCH_ACCURACY = 10_000
_SKETCH_SAMPLE_SIZE = 2000


def _quantile_rank_expr(numerator: object, denominator: object) -> str:
    return f"{numerator} * (n_total - 1) div {denominator}"


def covers_quantile_expr(points: Sequence[Fraction]) -> str:
    """Return a SQL predicate for whether any quantile needs the ``n`` ranks from ``n_below``, out of ``n_total``."""
    positions = (
        _quantile_rank_expr(point.numerator, point.denominator) for point in points
    )
    return " OR ".join(
        f"{position} BETWEEN n_below - 1 AND n_below + n - 1" for position in positions
    )


@dataclass(frozen=True)
class Histogram:
    """Counts per group and distinct value: ``cells`` has the columns ``by``, ``value``, ``counts`` and ``slice``."""

    cells: DataFrame
    by: tuple[str, ...]
    counts: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        value_column: str = "value",
        counts: Mapping[str, str] | None = None,
    ) -> "Histogram":
        """Eagerly build a histogram. ``counts`` maps names to expressions to sum, defaulting to the row count ``n``.

        The cells are checkpointed because range bounds are sampled and all readers must see the same partitioning.
        """
        counts = counts or {"n": "1"}
        sums = [
            F.expr(f"{weighted_sum_expr(df, expr)} AS {name}")
            for name, expr in counts.items()
        ]
        cells = (
            df.groupBy(*by, value_column)
            .agg(*sums)
            .withColumnRenamed(value_column, "value")
        )
        partitioned = cells.repartitionByRange(*by, "value").selectExpr(
            "*", "spark_partition_id() AS slice"
        )
        return cls(checkpoint(partitioned), tuple(by), tuple(counts))

    def ranked(self, where: str | None = None) -> DataFrame:
        """Return the non-null cells with their group's ``distinct_values`` and rank columns for each count.

        ``<count>_below`` is the count at smaller values and ``<count>_total`` is the group total.
        ``where`` filters to cells that overlap given ranks; other slices are pruned before the shuffle and sort.

        Each slice gets an offset row holding the total of the preceding slices. Its null value
        sorts first, so the running sum includes the offset.
        """
        cells = self.cells.filter("value IS NOT NULL")
        slices = self._slices(cells)
        if where:
            slices = slices.filter(where)
            # Safe to broadcast: there are at most as many slice IDs as shuffle partitions.
            cells = cells.join(
                broadcast(slices.select("slice").distinct()), "slice", "left_semi"
            )
        total_columns = [*(f"{c}_total" for c in self.counts), "distinct_values"]
        offsets = slices.selectExpr(
            *self.by,
            "slice",
            *[f"{c}_below AS {c}" for c in self.counts],
            *total_columns,
        )
        slice_window = running_window([*self.by, "slice"], "value NULLS FIRST")
        return (
            union_by_name([cells, offsets])
            .selectExpr(
                *self.by,
                "value",
                *self.counts,
                *[f"sum({c}) {slice_window} - {c} AS {c}_below" for c in self.counts],
                *[f"max({name}) {slice_window} AS {name}" for name in total_columns],
            )
            .filter(f"value IS NOT NULL AND ({where or 'true'})")
        )

    def quantiles(self, points: Sequence[Fraction]) -> DataFrame:
        """Return the exact ``quantiles`` at ``points``, and ``distinct_values``, per group with non-null values.

        A quantile is interpolated linearly at zero-based position p * (n - 1). The position uses integer
        arithmetic, so a quantile that falls on a row is exactly that row's value. At most two cells per
        point are collected.
        """

        def value_at(rank: str) -> str:
            return f"array_max(filter(cells, cell -> cell.n_below <= {rank})).value"

        fractions = [[point.numerator, point.denominator] for point in points]
        bounding_cells = (
            self.ranked(covers_quantile_expr(points))
            .groupBy(*self.by, "n_total", "distinct_values")
            .agg(F.expr("collect_list(struct(n_below, value)) AS cells"))
        )
        lower, upper = (
            value_at(f"{_quantile_rank_expr('p[0]', 'p[1]')} + {offset}")
            for offset in (0, 1)
        )
        interpolated = (
            f"{lower} + ({upper} - {lower}) * (p[0] * (n_total - 1) % p[1] / p[1])"
        )
        quantiles = f"transform({literal(fractions)}, p -> {interpolated}) AS quantiles"
        return bounding_cells.selectExpr(*self.by, quantiles, "distinct_values")

    def _slices(self, cells: DataFrame) -> DataFrame:
        """Return counts, cumulative offsets and group totals per group and slice. Windows see one row per slice."""
        sums = [F.expr(f"sum({c}) AS {c}") for c in self.counts]
        subtotals = cells.groupBy(*self.by, "slice").agg(
            *sums, F.expr("count(1) AS cell_count")
        )
        return subtotals.selectExpr(
            "*",
            *[
                f"sum({c}) {running_window(self.by, 'slice')} - {c} AS {c}_below"
                for c in self.counts
            ],
            *[f"sum({c}) {over(self.by)} AS {c}_total" for c in self.counts],
            f"sum(cell_count) {over(self.by)} AS distinct_values",
        )


def sketch_distribution(
    df: DataFrame, by: Sequence[str], value_column: str = "value"
) -> DataFrame:
    """Approximate each group's ``value_column`` distribution to within 0.001 using a bounded number of weighted rows.

    Only mergeable sketches are shuffled. The minimum, maximum, and null and non-null counts are exact.
    Sketches don't support weights, so a row is added to one sketch per set bit of its ``copies`` weight.
    """
    weight = f"bigint({row_weight_expr(df)})"
    set_bits = f"filter(sequence(0, int(log2({weight})) + 1), digit -> getbit({weight}, digit) = 1)"
    midpoints = literal(
        [(step + 0.5) / _SKETCH_SAMPLE_SIZE for step in range(_SKETCH_SAMPLE_SIZE)]
    )
    sketches = (
        df.selectExpr(
            *by,
            f"{value_column} AS value",
            f"explode(IF({weight} = 1, array(0), {set_bits})) AS digit",
        )
        .groupBy(*by, "digit", isnull("value"))
        .agg(
            F.expr("count(1) AS n"),
            F.expr(f"least(count(1), {_SKETCH_SAMPLE_SIZE}) AS steps"),
            F.expr("min(value) AS lowest"),
            F.expr("max(value) AS highest"),
            F.expr(
                f"percentile_approx(value, {midpoints}, {_SKETCH_ACCURACY}) AS quantiles"
            ),
        )
    )
    midpoint_value = (
        f"quantiles[int((2 * step + 1) * {_SKETCH_SAMPLE_SIZE} div (2 * steps))]"
    )
    return sketches.selectExpr(
        "*", "explode(sequence(0L, steps - 1)) AS step"
    ).selectExpr(
        *by,
        f"CASE step WHEN 0 THEN lowest WHEN steps - 1 THEN highest ELSE {midpoint_value} END AS {value_column}",
        f"shiftleft((step + 1) * n div steps - step * n div steps, digit) AS {WEIGHT_COLUMN}",
    )


def compute_approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    points: Sequence[Fraction],
    value_column: str = "value",
) -> DataFrame:
    """Return per-group ``quantiles`` with rank error within 0.001, plus exact non-null ``n`` and ``null_rows`` counts.

    Each quantile is an observed value. ``sketch_distribution`` bounds the rows per group, so the window is cheap.
    """
    non_null_weight = f"IF({value_column} IS NULL, 0, {WEIGHT_COLUMN})"
    ranked = sketch_distribution(df, by, value_column).selectExpr(
        "*",
        f"sum({non_null_weight}) {running_window(by, value_column)} AS reached",
        f"sum({non_null_weight}) {over(by)} AS n",
    )
    quantile_exprs = (
        f"min(IF(reached * {point.denominator} >= n * {point.numerator}, {value_column}, NULL))"
        for point in points
    )
    return ranked.groupBy(*by, "n").agg(
        F.expr(f"IF(n > 0, array({', '.join(quantile_exprs)}), NULL) AS quantiles"),
        F.expr(f"sum({WEIGHT_COLUMN}) - n AS null_rows"),
    )
