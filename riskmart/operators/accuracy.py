"""Discrimination metrics: how well a score separates bad loans (label 1) from good loans (label 0)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmart.operators.histogram import Histogram, sketch_distribution
from riskmart.operators.long_form import add_missing_features, melt


def _rank_scores(df: DataFrame, by: Sequence[str], score_col: str) -> DataFrame:
    return Histogram.of(
        df, by, score_col, {"bads": "label", "goods": "1 - label"}
    ).ranked()


def _with_roc_points(ranked: DataFrame) -> DataFrame:
    return ranked.selectExpr(
        "*",
        "bads_total - bads_below AS bads_above",
        "goods_total - goods_below AS goods_above",
        "try_divide(bads_total - bads_below, bads_total) AS tpr",
        "try_divide(goods_total - goods_below, goods_total) AS fpr",
    )


def gini(auc: str) -> str:
    """Return SQL that converts an AUC to a Gini coefficient."""
    return f"2 * {auc} - 1"


def compute_roc_curve(
    df: DataFrame, by: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Return one ROC point per group and distinct score, with bad and good counts at or above that ``threshold``."""
    points = _with_roc_points(_rank_scores(df, by, score_col))
    return points.selectExpr(
        *by, "value AS threshold", "bads_above", "goods_above", "tpr", "fpr"
    )


def compute_discrimination(
    df: DataFrame, by: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Compute exact ``auc``, ``gini`` and ``ks`` per group, plus counts ``n`` and ``bads``. Null scores are excluded.

    AUC is the probability that a bad row scores higher than a good one, with ties counting as half. KS is one-sided,
    so an inverted score yields 0. All three metrics are null for a single-class group.
    """
    metrics = (
        _with_roc_points(_rank_scores(df, by, score_col))
        .groupBy(*by)
        .agg(
            expr("sum(bads + goods) AS n"),
            expr("sum(bads) AS bads"),
            expr(
                "try_divide(sum(bads * (goods_below + goods / 2)), double(sum(bads)) * sum(goods)) AS auc"
            ),
            expr("max(tpr - fpr) AS ks"),
        )
    )
    return metrics.selectExpr(*by, "n", "bads", "auc", f"{gini('auc')} AS gini", "ks")


def compute_approx_discrimination(
    df: DataFrame, by: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Approximate ``compute_discrimination`` with a fixed shuffle size per group. AUC and KS are within 0.002.

    Each class is summarized by ``sketch_distribution``, with a CDF error below 0.001 even for clustered or tied
    scores. The AUC and KS errors are at most the sum of both classes' CDF errors. Counts remain exact.
    """
    return compute_discrimination(
        sketch_distribution(df, [*by, "label"], score_col), by, score_col
    )


def compute_feature_discrimination(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute univariate AUC and Gini per feature. AUC is below 0.5 if higher values indicate lower risk."""
    metrics = compute_discrimination(
        melt(df, features, ["label"]), ["feature_no"], "value"
    )
    return add_missing_features(metrics, features).selectExpr(
        "feature", "coalesce(n, 0) AS n", "coalesce(bads, 0) AS bads", "auc", "gini"
    )
