"""Decompose each loan's log-odds into per-feature contributions and aggregate them into feature importances."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from riskmart.functions.literals import literal, quoted
from riskmart.functions.windows import over, running_window
from riskmart.models import tree_shap
from riskmart.models.inputs import feature_group
from riskmart.models.model import LOGISTIC, CreditModel, ModelInput
from riskmart.models.preprocessing import standardise_inputs
from riskmart.models.scoring import score_with_model
from riskmart.operators.long_form import with_feature_names

ADDITIVITY_TOLERANCE = 1e-6

_TOTAL_CONTRIBUTION_SQL = "aggregate(contributions, 0D, (total, part) -> total + part)"
_ADDITIVITY_ERROR_SQL = f"abs(base_value + {_TOTAL_CONTRIBUTION_SQL} - margin)"

# Used when there is no model to explain, so that reports are empty but keep their schema.
_PLACEHOLDER_MODEL = CreditModel(
    "", LOGISTIC, 0.0, (ModelInput("age", False, None, None, 0.0, None, None, 0.0),)
)


def _mean_inputs(df: DataFrame, width: int) -> list[float]:
    """Return the element-wise mean of ``z``. A constant feature gets its exact value, so it contributes 0."""
    mean_sql = "IF(min(value) = max(value), min(value), avg(value))"
    values_df = df.selectExpr("posexplode_outer(z) AS (feature_no, value)")
    means = dict(values_df.groupBy("feature_no").agg(expr(mean_sql)).collect())
    return [means.get(feature_no, 0.0) for feature_no in range(width)]


@dataclass(frozen=True)
class Explanation:
    """Scored rows with their per-feature contributions.

    ``rows`` has ``margin``, ``score`` and ``base_value`` columns, plus ``z`` and ``contributions`` arrays in the
    order of ``inputs``, which are sorted by name. Each loan remains a single row, so duplicate loans are
    explained separately and per-loan operations need no shuffle.
    """

    rows: DataFrame
    inputs: tuple[ModelInput, ...]

    @classmethod
    def of(
        cls, df: DataFrame, model: CreditModel | None, *, against_average: bool = True
    ) -> "Explanation":
        """Explain a logistic model relative to the feature means of ``df``, or a boosted model with Shapley values.

        The means are computed eagerly in one pass over ``df``. If ``against_average`` is false, that pass is skipped
        and each logistic contribution is ``coefficient * z``. The result is empty if ``model`` is None.
        """
        if model is None:
            df, model = df.filter("false"), _PLACEHOLDER_MODEL
        inputs = tuple(sorted(model.inputs, key=lambda item: item.feature))
        z_values = ", ".join(standardise_inputs(inputs).values())
        scored_df = score_with_model(df, model).selectExpr(
            "*", f"array({z_values}) AS z"
        )
        if model.model_type == LOGISTIC:
            means = (
                _mean_inputs(scored_df, len(inputs))
                if against_average
                else [0.0] * len(inputs)
            )
            coef_means = list(
                enumerate(
                    zip((item.coefficient for item in inputs), means, strict=True)
                )
            )
            terms = [
                f"{literal(coef)} * (get(z, {index}) - {literal(mean)})"
                for index, (coef, mean) in coef_means
            ]
            contributions = expr(f"array({', '.join(terms)})")
            base_value = model.intercept + sum(
                coef * mean for _, (coef, mean) in coef_means
            )
        else:
            contributions = tree_shap.shapley_values(
                model, [item.feature for item in inputs], "z"
            )
            base_value = tree_shap.expected_margin(model)
        return cls(
            scored_df.withColumns(
                {"contributions": contributions, "base_value": lit(base_value)}
            ),
            inputs,
        )

    @property
    def features(self) -> list[str]:
        return [item.feature for item in self.inputs]

    def checked(self) -> "Explanation":
        """Add a check that fails the job if a row's base value and contributions do not sum to its margin.

        The check runs inline and needs no extra pass over the data.
        """
        error_sql = "raise_error('contributions do not add up to the margin')"
        validated_col = expr(
            f"IF({_ADDITIVITY_ERROR_SQL} < {ADDITIVITY_TOLERANCE}D, contributions, {error_sql})"
        )
        return replace(self, rows=self.rows.withColumn("contributions", validated_col))

    def per_input(self, keep_cols: Sequence[str]) -> DataFrame:
        """Return the contributions in long format, with one row per explained row and feature."""
        long_df = with_feature_names(
            self._long([*keep_cols, "model_version", "base_value"]), self.features
        )
        return long_df.select(
            *keep_cols, "model_version", "feature", "z", "contribution", "base_value"
        )

    def additivity(self, by: Sequence[str]) -> DataFrame:
        """Return each group's maximum absolute error between the margin and the base value plus contributions."""
        return (
            self.rows.selectExpr(
                "model_version",
                *by,
                "base_value",
                "margin",
                f"{_TOTAL_CONTRIBUTION_SQL} AS total",
            )
            .groupBy("model_version", *by)
            .agg(
                expr("count(1) AS n"),
                expr("max(base_value) AS base_value"),
                expr("avg(margin) AS mean_margin"),
                expr("avg(total) AS mean_total"),
                expr("max(abs(base_value + total - margin)) AS max_abs_error"),
            )
            .selectExpr("*", f"max_abs_error < {ADDITIVITY_TOLERANCE}D AS passed")
        )

    def importance(self) -> DataFrame:
        """Return each feature's mean absolute contribution, rank, share, direction and group.

        The unpartitioned windows run after aggregation, on only one row per feature.
        """
        has_variance = "min(z) < max(z) AND min(contribution) < max(contribution)"
        order_by = "mean_abs_contribution DESC, feature_no"
        total = f"sum(mean_abs_contribution) {over([])}"
        ranked_df = (
            self._long(["model_version"])
            .groupBy("feature_no", "model_version")
            .agg(
                expr("avg(abs(contribution)) AS mean_abs_contribution"),
                expr(
                    f"{has_variance} AND covar_pop(z, contribution) > 0 AS higher_value_raises_risk"
                ),
            )
            .selectExpr(
                "feature_no",
                "model_version",
                f"row_number() {over([], order_by)} AS driver_rank",
                "mean_abs_contribution",
                f"try_divide(mean_abs_contribution, {total}) AS share",
                f"try_divide(sum(mean_abs_contribution) {running_window([], order_by)}, {total}) AS cumulative_share",
                "higher_value_raises_risk",
                self._feature_group(),
            )
        )
        return with_feature_names(ranked_df, self.features)

    def group_importance(self) -> DataFrame:
        """Return importance per feature group and month. Rows with a null month cover the whole period."""
        monthly_df = (
            self._long(["snapshot_date"])
            .groupBy("snapshot_date", "feature_no")
            .agg(expr("sum(abs(contribution)) AS total"), expr("count(1) AS n"))
        )
        return (
            monthly_df.selectExpr(
                "explode(array(snapshot_date, NULL)) AS snapshot_date",
                "feature_no",
                "total",
                "n",
            )
            .groupBy("snapshot_date", "feature_no")
            .agg(expr("sum(total) / sum(n) AS mean_size"))
            .groupBy("snapshot_date", expr(self._feature_group()))
            .agg(
                expr("int(count(1)) AS n_inputs"), expr("sum(mean_size) AS importance")
            )
            .selectExpr(
                "*",
                f"try_divide(importance, sum(importance) {over(['snapshot_date'])}) AS share",
                f"row_number() {over(['snapshot_date'], 'importance DESC, feature_group')} AS group_rank",
            )
        )

    def top_reasons(self, keep_cols: Sequence[str], top_n: int) -> DataFrame:
        """Return up to ``top_n`` features that increase each row's risk the most, with their raw values."""
        entries_sql = "transform(contributions, (part, feature_no) -> struct(-part AS negated, feature_no))"
        top_entries_sql = f"slice(sort_array(filter({entries_sql}, entry -> entry.negated < 0)), 1, {top_n})"
        raw_values = ", ".join(
            f"double({quoted(feature)})" for feature in self.features
        )
        return (
            self.rows.selectExpr(
                *keep_cols, f"array({raw_values}) AS raw_values", "contributions"
            )
            .selectExpr(
                *keep_cols,
                "raw_values",
                f"posexplode({top_entries_sql}) AS (place, entry)",
            )
            .selectExpr(
                *keep_cols,
                "place + 1 AS driver_rank",
                f"{literal(self.features)}[entry.feature_no] AS feature",
                "raw_values[entry.feature_no] AS raw_value",
                "-entry.negated AS contribution",
            )
        )

    def _long(self, keep_cols: Sequence[str]) -> DataFrame:
        # The arrays are never empty. posexplode_outer avoids Spark's emptiness check, which would compute them twice.
        long_df = self.rows.selectExpr(
            *keep_cols,
            "z",
            "posexplode_outer(contributions) AS (feature_no, contribution)",
        )
        return long_df.selectExpr(
            *keep_cols, "feature_no", "z[feature_no] AS z", "contribution"
        )

    def _feature_group(self) -> str:
        groups = [feature_group(item.feature, item.is_numeric) for item in self.inputs]
        return f"{literal(groups)}[feature_no] AS feature_group"


def get_top_inputs(importance_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most important features, with two concentration metrics computed over all features."""
    return importance_df.selectExpr(
        "driver_rank",
        "feature",
        "share",
        "higher_value_raises_risk",
        f"sum(IF(driver_rank <= 10, share, NULL)) {over([])} AS top10_share",
        f"int(1 + sum(int(cumulative_share < 0.8D)) {over([])}) AS inputs_for_80",
    ).filter(f"driver_rank <= {top_n}")
