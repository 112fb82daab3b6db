"""Compress a numeric column before sorting, preserving its moments and selected exact quantiles.

A *bucket* (the ``bracket`` column) holds values that round to the same nine significant bits. The first pass counts
rows per bucket to locate each quantile. The second pass reads individual values from only those buckets. A continuous
feature typically fills a few thousand buckets regardless of row count, and a group always has fewer than a million.
"""

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, collect_list, explode, expr

from riskmart.functions.literals import literal
from riskmart.functions.windows import over, running_window
from riskmart.operators.copies import (
    WEIGHT_COLUMN,
    row_weight_expr,
    mean,
    weighted_sum_expr,
)
from riskmart.operators.histogram import Histogram, covers_quantile_expr
from riskmart.operators.joins import broadcast_if_small
from riskmart.scratch import checkpoint

# Groups with at most this many buckets are not compressed, so low cardinality can still be detected.
SMALL_BUCKET_COUNT = 20

_PRECISION_BITS = 9
_SPLIT_FACTOR = literal(2.0 ** (53 - _PRECISION_BITS) + 1)
_MAX_MAGNITUDE = literal(2.0**500)

# Veltkamp splitting rounds a double exactly, so bucketing preserves order. Extreme magnitudes are clamped.
_BUCKET_EXPR = f"IF(abs(value) < {_MAX_MAGNITUDE}, value * {_SPLIT_FACTOR} - (value * {_SPLIT_FACTOR} - value), signum(value) * {_MAX_MAGNITUDE})"


def _merge_buckets_by_group(buckets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode the array of groups in ``by[0]`` and re-aggregate the bucket statistics per group."""
    exploded = buckets.withColumn(by[0], explode(by[0]))
    return exploded.groupBy(*by, "bracket").agg(
        expr(f"{weighted_sum_expr(exploded)} AS {WEIGHT_COLUMN}"),
        expr("min(lowest) AS lowest"),
        expr("max(highest) AS highest"),
        expr(f"{mean(exploded, 'shift')} AS shift"),
        expr(f"{mean(exploded, 'square')} AS square"),
    )


def _filter_to_buckets(
    values: DataFrame, buckets: DataFrame, by: Sequence[str], overlapping: bool
) -> DataFrame:
    """Keep values that fall in one of their group's ``buckets``, with one row per matching group."""
    if not overlapping:
        return values.join(
            broadcast_if_small(buckets.select(*by, "bracket")),
            [*by, "bracket"],
            "left_semi",
        )
    group_col, join_keys = by[0], [*by[1:], "bracket"]
    lookup = broadcast_if_small(
        buckets.groupBy(*join_keys).agg(collect_list(group_col).alias("opened_in"))
    )
    return values.join(lookup, join_keys).withColumn(
        group_col, explode(array_intersect(group_col, "opened_in"))
    )


def compress_for_quantiles(
    df: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[Fraction],
    margin: float = 0.0,
    *,
    overlapping: bool = False,
) -> DataFrame:
    """Compress each group to weighted rows, preserving its null count and ``value`` quantiles at ``probabilities``.

    A bucket containing no requested quantile collapses to one row with its mean ``value`` and ``variance``; all other
    rows have a variance of 0. Distinct values at most ``margin`` below a quantile are never merged.

    ``df`` is scanned twice, so it should be stored or checkpointed. The ``by`` columns must be non-null. If
    ``overlapping`` is set, ``by[0]`` is an array of all groups a row belongs to, and the row is aggregated only once.
    """
    needs_exact_values = f"""
        {covers_quantile_expr(probabilities)}
        OR (highest + {literal(margin)} >= lead(lowest) {over(by, "bracket")}) IS TRUE
        OR count(bracket) {over(by)} <= {SMALL_BUCKET_COUNT}"""
    values = df.selectExpr(
        *by,
        "double(value) AS value",
        f"bigint({row_weight_expr(df)}) AS {WEIGHT_COLUMN}",
    )
    values = values.selectExpr("*", f"{_BUCKET_EXPR} AS bracket")
    bucket_stats = values.groupBy(*by, "bracket").agg(
        expr(f"{weighted_sum_expr(values)} AS {WEIGHT_COLUMN}"),
        expr("min(value) AS lowest"),
        expr("max(value) AS highest"),
        expr(f"{mean(values, 'value - bracket')} AS shift"),
        expr(f"{mean(values, '(value - bracket) * (value - bracket)')} AS square"),
    )
    buckets = checkpoint(
        (_merge_buckets_by_group(bucket_stats, by) if overlapping else bucket_stats)
        .selectExpr("*", f"IF(bracket IS NULL, 0, {WEIGHT_COLUMN}) AS n")
        .selectExpr(
            "*",
            f"sum(n) {running_window(by, 'bracket')} - n AS n_below",
            f"sum(n) {over(by)} AS n_total",
        )
        .selectExpr(
            "*", f"n > 0 AND lowest < highest AND ({needs_exact_values}) AS is_opened"
        )
    )
    selected_values = _filter_to_buckets(
        values, buckets.filter("is_opened"), by, overlapping
    )
    exact_rows = selected_values.selectExpr(
        *by, "value", WEIGHT_COLUMN, "0D AS variance"
    )
    summary_rows = buckets.filter("NOT is_opened").selectExpr(
        *by,
        "least(greatest(bracket + shift, lowest), highest) AS value",
        WEIGHT_COLUMN,
        "IF(lowest < highest, square - shift * shift, 0D) AS variance",
    )
    return exact_rows.unionByName(summary_rows)


def build_compressed_histogram(
    df: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[Fraction],
    margin: float = 0.0,
    *,
    overlapping: bool = False,
) -> Histogram:
    """Build a histogram of ``compress_for_quantiles`` output. ``scatter`` is each cell's sum of squared deviations."""
    compressed = compress_for_quantiles(
        df, by, probabilities, margin, overlapping=overlapping
    )
    histogram = Histogram.of(compressed, by, counts={"n": "1", "scatter": "variance"})
    return replace(histogram, counts=("n",))
