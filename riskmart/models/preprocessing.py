"""Clip outliers, impute nulls and standardise, using statistics fitted on the training data only.

MLlib's ``Imputer`` and ``StandardScaler`` are not used: they use an uninterpolated median and the sample
standard deviation, do not support clipping, and would each need a separate pass over the data.
"""

from collections.abc import Sequence
from dataclasses import asdict
from fractions import Fraction

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from riskmart.errors import DataCheckError
from riskmart.functions.literals import alias_expressions, to_ddl, literal, quoted
from riskmart.models.inputs import NUMERIC_INPUTS
from riskmart.models.model import ModelInput
from riskmart.operators.brackets import build_compressed_histogram
from riskmart.operators.copies import row_weight_expr
from riskmart.operators.histogram import compute_approx_quantiles
from riskmart.operators.joins import broadcast_if_small
from riskmart.operators.long_form import add_missing_features, melt
from riskmart.sources.local import create_local_dataframe

STATISTICS = ("cap_low", "cap_high", "fill_value", "center", "spread")
PREPROCESSOR_COLUMNS = {
    "feature": "string",
    "is_numeric": "boolean",
    **dict.fromkeys(STATISTICS, "double"),
}

# Clipping at the 1st and 99th percentiles never changes the median, so all three use the unclipped values.
_CUT_POINTS = {
    "cap_low": Fraction(1, 100),
    "fill_value": Fraction(1, 2),
    "cap_high": Fraction(99, 100),
}

_INFINITY = float("inf")


def _clip_and_impute(value: str, cap_low: str, cap_high: str, fill_value: str) -> str:
    """Return SQL that clips a value to the caps, or imputes it if null.

    ``least`` and ``greatest`` skip nulls, so without the null check a missing value would be replaced by a cap.
    """
    return f"IF({value} IS NULL, {fill_value}, least(greatest({value}, {cap_low}), {cap_high}))"


def standardise(
    feature: str, cap_low: str, cap_high: str, fill_value: str, center: str, spread: str
) -> str:
    """Return SQL that clips, imputes and scales a feature, given SQL expressions for its five statistics."""
    value = f"double({quoted(feature)})"
    return f"({_clip_and_impute(value, cap_low, cap_high, fill_value)} - {center}) / {spread}"


def statistics_of(item: ModelInput) -> tuple[float | None, ...]:
    """Return an input's five preprocessing statistics. For flags, clipping and scaling are no-ops."""
    if item.is_numeric:
        return item.cap_low, item.cap_high, item.fill_value, item.center, item.spread
    return -_INFINITY, _INFINITY, item.fill_value, 0.0, 1.0


def standardise_inputs(inputs: Sequence[ModelInput]) -> dict[str, str]:
    """Return the preprocessing SQL for each input, keyed by feature name."""
    return {
        item.feature: standardise(item.feature, *map(literal, statistics_of(item)))
        for item in inputs
    }


def _with_scaling_statistics(
    counts_df: DataFrame, quantiles_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the five statistics, ``n`` and ``null_rows`` per group from weighted values and their quantiles.

    The first three quantiles are the cut points. Moments are computed about the median for numerical stability,
    and are exactly zero for a constant feature. A row may hold the mean of a bin that does not straddle a cap,
    with the bin's sum of squared deviations in ``scatter``.
    """
    quantiles_df = broadcast_if_small(quantiles_df)
    cuts_df = quantiles_df.selectExpr(
        *by, *[f"quantiles[{i}] AS {name}" for i, name in enumerate(_CUT_POINTS)]
    )
    extra_quantiles_sql = f"slice(quantiles, {len(_CUT_POINTS) + 1}, size(quantiles)) AS further_quantiles"
    deviation = f"({_clip_and_impute('value', 'cap_low', 'cap_high', 'fill_value')} - fill_value)"
    bin_sum_squares = "IF(value BETWEEN cap_low AND cap_high, scatter, 0)"
    return (
        counts_df.join(cuts_df, list(by), "left")
        .groupBy(*by, *_CUT_POINTS)
        .agg(
            expr("sum(n) AS n"),
            expr("sum(IF(value IS NULL, n, 0)) AS null_rows"),
            expr(f"sum(n * {deviation}) / sum(n) AS shift"),
            expr(
                f"sum(n * {deviation} * {deviation} + {bin_sum_squares}) / sum(n) AS square"
            ),
        )
        .selectExpr(
            "*",
            "fill_value + shift AS center",
            "IF(square = 0, 1, sqrt(square - shift * shift)) AS spread",
        )
        .select(*by, "n", "null_rows", *STATISTICS)
        .join(quantiles_df.selectExpr(*by, extra_quantiles_sql), list(by), "left")
    )


def exact_statistics(
    values: DataFrame,
    by: Sequence[str],
    further_points: Sequence[Fraction] = (),
    *,
    overlapping: bool = False,
) -> DataFrame:
    """Compute exact preprocessing statistics of ``value`` per group, plus any requested ``further_quantiles``.

    ``values`` is scanned twice, and only values near a quantile are shuffled. If ``overlapping`` is true, the
    first column in ``by`` lists all the groups that a value belongs to.
    """
    probabilities = [*_CUT_POINTS.values(), *further_points]
    histogram = build_compressed_histogram(
        values, by, probabilities, overlapping=overlapping
    )
    return _with_scaling_statistics(
        histogram.cells, histogram.quantiles(probabilities), by
    )


def sketched_statistics(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like ``exact_statistics``, but with approximate caps and median. Only sketches and sums are shuffled."""
    quantiles_df = compute_approx_quantiles(values, by, list(_CUT_POINTS.values()))
    return _with_scaling_statistics(
        values.selectExpr("*", f"{row_weight_expr(values)} AS n", "0D AS scatter"),
        quantiles_df,
        by,
    )


def fit_statistics(
    df: DataFrame, features: Sequence[str], numeric_cols: Sequence[str] = NUMERIC_INPUTS
) -> DataFrame:
    """Compute one row of statistics per feature. Flags get only a fill value; all-null features get nulls."""
    stats_df = add_missing_features(
        exact_statistics(melt(df, features), ["feature_no"]), features
    )
    stat_exprs = {
        name: name if name == "fill_value" else f"IF(is_numeric, {name}, NULL)"
        for name in STATISTICS
    }
    return stats_df.selectExpr(
        "*", f"array_contains({literal(numeric_cols)}, feature) AS is_numeric"
    ).selectExpr("feature", "is_numeric", *alias_expressions(stat_exprs))


def build_model_input(feature: str, stats_row: Row) -> ModelInput:
    """Build a ``ModelInput`` from an ``exact_statistics`` row. Flags keep only the fill value."""
    is_numeric = feature in NUMERIC_INPUTS
    stats = {
        name: stats_row[name] if is_numeric or name == "fill_value" else None
        for name in STATISTICS
    }
    return ModelInput(feature, is_numeric, **stats)


def fit_preprocessor(
    df: DataFrame, features: Sequence[str], numeric_cols: Sequence[str] = NUMERIC_INPUTS
) -> tuple[ModelInput, ...]:
    """Run ``fit_statistics`` and collect the result as model inputs, in the order of ``features``."""
    inputs = {
        row.feature: ModelInput(**row.asDict())
        for row in fit_statistics(df, features, numeric_cols).collect()
    }
    return tuple(inputs[feature] for feature in features)


def save_preprocessor(
    spark: SparkSession, inputs: Sequence[ModelInput], path: str
) -> None:
    """Write a standalone preprocessor to Parquet, overwriting ``path``. Saved models already include their own."""
    rows = [
        asdict(item) | {"position": position} for position, item in enumerate(inputs)
    ]
    create_local_dataframe(
        spark, rows, {"position": "int", **PREPROCESSOR_COLUMNS}
    ).write.mode("overwrite").parquet(path)


def load_preprocessor(spark: SparkSession, path: str) -> tuple[ModelInput, ...]:
    """Load the inputs written by ``save_preprocessor``, in their original order."""
    rows = (
        spark.read.schema(to_ddl({"position": "int", **PREPROCESSOR_COLUMNS}))
        .parquet(path)
        .collect()
    )
    return tuple(ModelInput(*field_values) for _, *field_values in sorted(rows))


def apply_preprocessor(
    df: DataFrame, inputs: Sequence[ModelInput], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the model matrix: ``keep_cols`` followed by each preprocessed feature under its original name."""
    return df.selectExpr(*keep_cols, *alias_expressions(standardise_inputs(inputs)))


def validate_matrix(matrix_df: DataFrame, inputs: Sequence[ModelInput]) -> None:
    """Raise ``DataCheckError`` if a feature is missing from the matrix, had no training values or contains nulls."""
    missing_features = {item.feature for item in inputs} - set(matrix_df.columns)
    if missing_features:
        raise DataCheckError(f"preprocessing lost inputs: {sorted(missing_features)}")
    if unfitted_features := [
        item.feature for item in inputs if item.fill_value is None
    ]:
        raise DataCheckError(
            f"no training row has a value for: {', '.join(unfitted_features)}"
        )
    null_checks = [f"{quoted(item.feature)} IS NULL" for item in inputs]
    if null_checks and not matrix_df.filter(" OR ".join(null_checks)).isEmpty():
        raise DataCheckError("preprocessing left nulls in the model matrix")
