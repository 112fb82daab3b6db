"""Population stability index (PSI), which measures how far a distribution has drifted from its baseline.

A baseline is aggregated once into one row of bins per group. Current rows are then counted into those bins,
so comparing any number of months takes a single pass and shuffles only counts.

A baseline with at most ten distinct values gets one bin per value and one for unseen values. Other baselines are
binned by decile, with left-closed intervals. Nulls have their own bin. Counts are stored as twelve-element
arrays: ten slots for the values or ranges, then unseen, then missing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmart.functions.binning import DECILE_POINTS, count_edges, inner_edges
from riskmart.functions.status import psi_status
from riskmart.operators.brackets import SMALL_BUCKET_COUNT, build_compressed_histogram
from riskmart.operators.copies import (
    row_weight_expr,
    select_with_weight,
    weighted_sum_expr,
)
from riskmart.operators.histogram import compute_approx_quantiles
from riskmart.operators.joins import broadcast_if_small

MAX_DISCRETE_VALUES = 10
SHARE_FLOOR = 1e-4

# Treat values this close below an edge as equal to it, so floating-point error can't move ties to another bin.
EDGE_TOLERANCE = 1e-9

_UNSEEN, _MISSING, _SLOTS = 10, 11, 12

# Histogram compression keeps distinct counts this low exact, and an HLL sketch never overestimates a count
# of ten by 2x, so no baseline above this threshold is discrete.
_POSSIBLY_DISCRETE = f"coalesce(distinct_values, 0) <= {SMALL_BUCKET_COUNT}"


def _range_bin_expr(edges: str, value: str) -> str:
    return count_edges(edges, "<=", f"{value} + {EDGE_TOLERANCE}D")


def _bin_index_expr(value: str) -> str:
    return f"""
        CASE WHEN {value} IS NULL THEN {_MISSING}
             WHEN NOT is_discrete THEN {_range_bin_expr("cuts", value)}
             WHEN array_contains(cuts, {value}) THEN int(array_position(cuts, {value})) - 1
             ELSE {_UNSEEN} END"""


def exact_bins(baseline: DataFrame, by: Sequence[str]) -> DataFrame:
    """Bin the ``value`` column of each group at its exact deciles.

    Returns one row per group with its eleven ``quantiles``, ``is_discrete``, ``cuts`` (the values if discrete,
    otherwise the edges) and ``baseline_counts``. The result is materialized eagerly, ready to join. The baseline
    is read twice, and only values close to a decile are shuffled.
    """
    histogram = build_compressed_histogram(baseline, by, DECILE_POINTS, EDGE_TOLERANCE)
    return _build_bins(histogram.cells, histogram.quantiles(DECILE_POINTS), by)


def sketched_bins(baseline: DataFrame, by: Sequence[str]) -> DataFrame:
    """Bin like ``exact_bins`` but at approximate deciles, in three passes that shuffle only sketches and counts."""
    deciles = compute_approx_quantiles(baseline, by, DECILE_POINTS).select(
        *by, "quantiles"
    )
    cardinality = baseline.groupBy(*by).agg(
        expr("hll_sketch_estimate(hll_sketch_agg(xxhash64(value))) distinct_values")
    )
    return _build_bins(
        baseline.selectExpr(*by, "value", f"{row_weight_expr(baseline)} AS n"),
        deciles.join(cardinality, list(by)),
        by,
    )


def _build_bins(counts: DataFrame, summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build bins from weighted values, their ``quantiles`` and a possibly approximate ``distinct_values``.

    Values are first aggregated into a few cells per group: one per value if there may be at most ten, otherwise
    one per range, represented by its minimum. The cells then determine exactly whether the group is discrete.
    """
    summary = broadcast_if_small(
        summary.selectExpr("*", f"{inner_edges('quantiles')} AS edges")
    )
    cell_key = f"IF(value IS NULL OR {_POSSIBLY_DISCRETE}, value, {_range_bin_expr('edges', 'value')})"
    groups = (
        counts.join(summary, list(by), "left")
        .groupBy(*by, expr(cell_key))
        .agg(expr("min(value) AS value"), expr("sum(n) AS n"))
        .groupBy(*by)
        .agg(
            expr("collect_list(struct(value, n)) AS cells"),
            expr("sort_array(collect_list(value)) AS seen"),
        )
        .join(summary, list(by), "left")
        .selectExpr(
            "*",
            f"{_POSSIBLY_DISCRETE} AND size(seen) <= {MAX_DISCRETE_VALUES} AS is_discrete",
        )
        .selectExpr("*", "IF(is_discrete, seen, edges) AS cuts")
    )
    rows_in_bin = f"aggregate(cells, 0L, (total, cell) -> total + IF({_bin_index_expr('cell.value')} = slot, cell.n, 0))"
    bin_counts = f"transform(sequence(0, {_SLOTS - 1}), slot -> {rows_in_bin})"
    return broadcast_if_small(
        groups.selectExpr(
            *by, "quantiles", "is_discrete", "cuts", f"{bin_counts} AS baseline_counts"
        )
    )


def count_by_bin(
    current: DataFrame, bins: DataFrame, by: Sequence[str], period_keys: Sequence[str]
) -> DataFrame:
    """Compute ``current_counts`` per baseline group ``by`` and ``period_keys``. Rows without a baseline are dropped."""
    count_exprs = ", ".join(
        weighted_sum_expr(current, f"int(slot = {slot})") for slot in range(_SLOTS)
    )
    binned = select_with_weight(
        current.join(bins, list(by)),
        *period_keys,
        *by,
        f"{_bin_index_expr('value')} AS slot",
    )
    return binned.groupBy(*period_keys, *by).agg(
        expr(f"array({count_exprs}) AS current_counts")
    )


def merge_bin_counts(bin_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``count_by_bin`` results element-wise, grouped by ``keys``."""
    count_exprs = ", ".join(f"sum(current_counts[{slot}])" for slot in range(_SLOTS))
    return bin_counts.groupBy(*keys).agg(
        expr(f"array({count_exprs}) AS current_counts")
    )


def with_psi(bin_counts: DataFrame, bins: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join ``count_by_bin`` results to their bins and add baseline and current row counts, ``psi`` and ``status``.

    Shares are floored to keep the term for an empty bin finite, and are not renormalised afterwards.
    """
    baseline_share = f"greatest(baseline / baseline_rows, {SHARE_FLOOR}D)"
    current_share = f"greatest(now / current_rows, {SHARE_FLOOR}D)"
    psi_term = f"(baseline, now) -> ({current_share} - {baseline_share}) * ln({current_share} / {baseline_share})"
    return (
        bin_counts.join(bins, list(by))
        .selectExpr(
            "*",
            "aggregate(baseline_counts, 0L, (total, n) -> total + n) AS baseline_rows",
            "aggregate(current_counts, 0L, (total, n) -> total + n) AS current_rows",
        )
        .selectExpr(
            "*", f"zip_with(baseline_counts, current_counts, {psi_term}) AS psi_terms"
        )
        .selectExpr(
            "*",
            "aggregate(sort_array(psi_terms), 0D, (total, term) -> total + term) AS psi",
        )
        .selectExpr("*", f"{psi_status('psi')} AS status")
    )


def compare_to_baseline(
    current: DataFrame, bins: DataFrame, by: Sequence[str], period_keys: Sequence[str]
) -> DataFrame:
    """Compute the PSI of the ``value`` column per baseline group ``by`` and ``period_keys``."""
    return with_psi(count_by_bin(current, bins, by, period_keys), bins, by)


def explode_bin_details(psi_results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``compare_to_baseline`` results into one row per bin, omitting bins that are empty on both sides."""
    bin_kind = f"""
        CASE WHEN slot = {_MISSING} THEN 'missing' WHEN slot = {_UNSEEN} THEN 'unseen'
             WHEN is_discrete THEN 'value' ELSE 'range' END"""
    return (
        psi_results.selectExpr("*", "posexplode(psi_terms) AS (slot, psi_term)")
        .selectExpr(
            *keys,
            f"{bin_kind} AS bin_kind",
            f"IF(slot < {_UNSEEN}, slot, 0) AS bin_no",
            "get(cuts, IF(is_discrete, slot, slot - 1)) AS bin_value",
            "baseline_counts[slot] AS baseline_rows",
            "current_counts[slot] AS current_rows",
            "psi_term",
        )
        .filter("baseline_rows + current_rows > 0")
    )
