"""Summary statistics for numeric features."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmart.operators.brackets import build_compressed_histogram
from riskmart.operators.histogram import compute_approx_quantiles
from riskmart.operators.joins import broadcast_if_small
from riskmart.operators.long_form import add_missing_features, melt, with_feature_names

PERCENTILES = {
    f"p{percent:02}": Fraction(percent, 100) for percent in (1, 5, 50, 95, 99)
}
_PERCENTILE_COLUMNS = [
    f"quantiles[{index}] AS {name}" for index, name in enumerate(PERCENTILES)
]


def describe(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact percentiles of each feature.

    ``df`` is scanned twice, and only values close to a percentile, the minimum or the maximum are shuffled.
    """
    probabilities = [*PERCENTILES.values(), Fraction(0), Fraction(1)]
    histogram = build_compressed_histogram(
        melt(df, features).filter("value IS NOT NULL"), ["feature_no"], probabilities
    )
    percentiles = histogram.quantiles(probabilities).selectExpr(
        "feature_no", *_PERCENTILE_COLUMNS
    )
    # Subtract the median before summing squares to avoid catastrophic cancellation when the variance is small.
    moments = (
        histogram.cells.join(broadcast_if_small(percentiles), "feature_no")
        .groupBy("feature_no", *PERCENTILES)
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n * (value - p50)) / sum(n) AS shift"),
            expr("sum(n * pow(value - p50, 2) + scatter) AS squares"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
        )
    )
    return add_missing_features(moments, features).selectExpr(
        "feature",
        "coalesce(n, 0) AS n",
        "p50 + shift AS mean_value",
        "sqrt(try_divide(squares - n * shift * shift, n - 1)) AS std_value",
        "min_value",
        *PERCENTILES,
        "max_value",
    )


def compute_approx_percentiles(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute exact counts and approximate percentiles per group and feature in one pass, shuffling only sketches."""
    sketches = compute_approx_quantiles(
        melt(df, features, by), [*by, "feature_no"], list(PERCENTILES.values())
    )
    return with_feature_names(sketches, features).selectExpr(
        *by, "feature", "n", "null_rows", *_PERCENTILE_COLUMNS
    )
