"""Score calibration: predicted versus observed default rates by risk decile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmart.functions.binning import DECILE_POINTS, count_edges, inner_edges
from riskmart.functions.literals import literal
from riskmart.operators.copies import mean, select_with_weight, weighted_sum_expr
from riskmart.operators.histogram import Histogram, compute_approx_quantiles
from riskmart.operators.joins import broadcast_if_small


def _decile_expr(edges: str, score_col: str) -> str:
    """Return SQL for a score's decile. Bins are right-closed, and tied scores always share a bin."""
    return f"1 + {count_edges(edges, '<', score_col)} AS decile"


def _compute_decile_edges(histogram: Histogram) -> DataFrame:
    return histogram.quantiles(DECILE_POINTS).selectExpr(
        *histogram.by, f"{inner_edges('quantiles')} AS edges"
    )


def with_deciles(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the equal-frequency ``decile`` of ``score`` within each group. Heavy ties yield fewer than ten bins."""
    edges = broadcast_if_small(_compute_decile_edges(Histogram.of(scores, by, "score")))
    return scores.join(edges, list(by), "left").selectExpr(
        *scores.columns, _decile_expr("edges", "score")
    )


def build_calibration_table(labeled_scores: DataFrame) -> DataFrame:
    """Return row count, mean score and mean label per exact score decile, plus a total row with a null decile."""
    histogram = Histogram.of(labeled_scores, [], "score", {"n": "1", "bads": "label"})
    edges = [
        edge for row in _compute_decile_edges(histogram).collect() for edge in row.edges
    ]
    return (
        histogram.cells.selectExpr("*", _decile_expr(literal(edges), "value"))
        .rollup("decile")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n * value) / sum(n) AS predicted"),
            expr("sum(bads) / sum(n) AS actual"),
        )
    )


def build_approx_calibration_table(
    labeled_scores: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return ten rows per group, binned at approximate deciles. Statistics are exact for each ``upper_edge``.

    ``labeled_scores`` is scanned twice, and only sketches and partial sums are shuffled.
    """
    deciles = compute_approx_quantiles(labeled_scores, by, DECILE_POINTS[1:], "score")
    edges = broadcast_if_small(
        deciles.selectExpr(*by, "n + null_rows AS total_rows", "quantiles AS edges")
    )
    binned = select_with_weight(
        labeled_scores.join(edges, list(by)),
        *by,
        "score",
        "label",
        _decile_expr("edges", "score"),
    )
    decile_stats = binned.groupBy(*by, "decile").agg(
        expr(weighted_sum_expr(binned)).alias("n"),
        expr(mean(binned, "score")).alias("predicted"),
        expr(mean(binned, "label")).alias("actual"),
    )
    return (
        edges.selectExpr("*", "explode(sequence(1, 10)) AS decile")
        .join(decile_stats, [*by, "decile"], "left")
        .selectExpr(
            *by,
            "decile",
            "total_rows",
            "edges[decile - 1] AS upper_edge",
            "coalesce(n, 0) AS n",
            "predicted",
            "actual",
        )
    )
