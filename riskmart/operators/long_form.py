"""Unpivot numeric columns to long format so that a single query plan can process them all."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskmart.functions.literals import literal, quoted
from riskmart.operators.copies import select_with_weight
from riskmart.sources.local import create_local_dataframe


def melt(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and feature, with ``id_columns``, the index ``feature_no`` and ``value``.

    An index is much cheaper to hash, sort and shuffle than a name; names are restored on the small result.
    """
    values = ", ".join(f"double({quoted(feature)})" for feature in features)
    return select_with_weight(
        df, *id_columns, f"posexplode(array({values})) AS (feature_no, value)"
    )


def with_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the ``feature_no`` index with a ``feature`` name column."""
    return df.selectExpr(
        f"string({literal(features)}[feature_no]) AS feature", "*"
    ).drop("feature_no")


def add_missing_features(statistics: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace ``feature_no`` with names in per-feature statistics, adding a row of nulls for each missing feature."""
    names = create_local_dataframe(
        statistics.sparkSession,
        enumerate(features),
        {"feature_no": "int", "feature": "string"},
    )
    return names.join(statistics, "feature_no", "left").drop("feature_no")
