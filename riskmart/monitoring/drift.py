"""Measure drift between each month's new loans and the training data of that month's champion."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmart.functions.literals import literal
from riskmart.functions.status import status_above
from riskmart.functions.windows import over, previous_month_value
from riskmart.models.champions import Champions
from riskmart.models.inputs import MODEL_INPUTS
from riskmart.models.scoring import (
    explode_model_versions,
    score_by_version,
    with_model_no,
)
from riskmart.months import Months, filter_by_months, get_distinct_months
from riskmart.operators import psi
from riskmart.operators.copies import collapse, mean, select_with_weight
from riskmart.operators.long_form import melt, with_feature_names
from riskmart.operators.training_set import build_labelled_loans
from riskmart.scratch import checkpoint
from riskmart.sources.schemas import CLICK_MEASURES

# Alert thresholds for the increase in the share of loans without clickstream over the training baseline.
COVERAGE_WATCH = 0.10
COVERAGE_ACT = 0.25

# The feature store columns that monitoring reads.
MONITORED_COLUMNS = (
    "loan_id",
    "snapshot_date",
    "has_clickstream_history",
    *MODEL_INPUTS,
)

SCORE_DRIFT_COLUMNS = {
    "snapshot_date": "date",
    "model_version": "string",
    "baseline_rows": "bigint",
    "current_rows": "bigint",
    "psi": "double",
    "status": "string",
}

Binning = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class DriftMonitor:
    """Compare the ``current`` feature rows with training baselines built from the ``labelled`` loans.

    A month is monitored if it has feature rows and a champion with a non-empty training set. Each champion's
    baseline is binned once and reused for every month it was in production.
    """

    champions: Champions
    labelled: DataFrame
    current: DataFrame

    @classmethod
    def of(
        cls,
        features_df: DataFrame,
        labels_df: DataFrame,
        champions: Champions,
        months: Months = None,
    ) -> "DriftMonitor":
        """Create a monitor for ``months``.

        ``features_df`` is read for both the baseline and the current data, so it should be stored or checkpointed.
        """
        champions = champions.live_in(months)
        features_df = features_df.selectExpr(
            *[name for name in features_df.columns if name in MONITORED_COLUMNS]
        )
        latest_train_date = max(
            (model.train_date for model in champions.models), default=None
        )
        labelled_df = build_labelled_loans(features_df, labels_df, latest_train_date)
        return cls(
            champions,
            labelled_df,
            champions.assign(filter_by_months(features_df, months)),
        )

    def sharing_baseline(self) -> "DriftMonitor":
        """Return a copy with the joined labels and features checkpointed for reuse across comparisons."""
        return replace(self, labelled=checkpoint(self.labelled))

    def input_drift(self, binning: Binning = psi.exact_bins) -> DataFrame:
        """Run ``psi.compare_to_baseline`` per month and feature, on the values before preprocessing."""
        by = ["model_no", "feature_no"]
        values_df = _unpivot_inputs(self.labelled, ["usable_from"])
        if binning is psi.exact_bins and len(self.champions.models) > 1:
            # Pre-aggregate before exploding by champion, so that the values are counted only once.
            values_df = checkpoint(collapse(values_df))
        train_dates_sql = f"CAST({literal([model.train_date for model in self.champions.models])} AS array<date>)"
        baselines_df = values_df.selectExpr(
            "*", f"posexplode({train_dates_sql}) AS (model_no, train_date)"
        )
        bins_df = binning(baselines_df.filter("usable_from <= train_date"), by)
        current_df = _unpivot_inputs(
            with_model_no(self.current, self.champions.models),
            ["snapshot_date", "model_no"],
        )
        drift_df = psi.compare_to_baseline(current_df, bins_df, by, ["snapshot_date"])
        return with_feature_names(self.champions.assign(drift_df), MODEL_INPUTS)

    def score_bins(self) -> DataFrame:
        """Compute each champion's baseline score bins from its own training set."""
        scored_df = score_by_version(self._baseline(), self.champions.models)
        scores_df = checkpoint(
            select_with_weight(scored_df, "model_version", "score AS value")
        )
        return psi.exact_bins(scores_df, ["model_version"])

    def count_scores(
        self, scores_df: DataFrame, bins_df: DataFrame, months: Months = None
    ) -> DataFrame:
        """Count scores per bin for each monitored month in ``months``, regardless of which model produced them."""
        loan_months = get_distinct_months(filter_by_months(self.current, months))
        monitored_df = filter_by_months(
            scores_df.selectExpr("snapshot_date", "score AS value"), loan_months
        )
        return psi.count_by_bin(
            self.champions.assign(monitored_df),
            bins_df,
            ["model_version"],
            ["snapshot_date"],
        )

    def score_drift(self, scores_df: DataFrame) -> DataFrame:
        """Compute the population stability index (PSI) of the scores for each monitored month in ``scores_df``."""
        bins_df = self.score_bins()
        return psi.with_psi(
            self.count_scores(scores_df, bins_df), bins_df, ["model_version"]
        ).selectExpr(*SCORE_DRIFT_COLUMNS)

    def coverage_shift(self) -> DataFrame:
        """Compare each monitored month's share of loans without clickstream with the training baseline."""
        baseline_df = self._baseline()
        no_history_sql = "int(NOT has_clickstream_history)"
        baseline_share_df = baseline_df.groupBy("model_version").agg(
            expr(mean(baseline_df, no_history_sql)).alias("baseline_share")
        )
        return (
            self.current.groupBy("snapshot_date", "model_version")
            .agg(expr(mean(self.current, no_history_sql)).alias("current_share"))
            .join(baseline_share_df, "model_version")
            .select("snapshot_date", "model_version", "current_share", "baseline_share")
            .selectExpr("*", "current_share - baseline_share AS rise")
            .selectExpr(
                "*", f"{status_above('rise', COVERAGE_WATCH, COVERAGE_ACT)} AS status"
            )
        )

    def _baseline(self) -> DataFrame:
        return explode_model_versions(self.labelled, self.champions.models).filter(
            "usable_from <= train_date"
        )


def _unpivot_inputs(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Unpivot the model inputs to one row per value.

    Zero-filled clickstream values are excluded because they would look like drift; ``coverage_shift`` tracks them.
    """
    non_click_mask = literal(
        [feature not in CLICK_MEASURES for feature in MODEL_INPUTS]
    )
    values_df = melt(df, MODEL_INPUTS, [*keep_cols, "has_clickstream_history"])
    return values_df.filter(
        f"has_clickstream_history OR {non_click_mask}[feature_no]"
    ).drop("has_clickstream_history")


def get_top_drifted_inputs(input_drift_df: DataFrame, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` features by PSI, with their PSI from the previous month.

    PSI is rounded to twelve decimal places for ranking, and ties are broken by feature name.
    """
    return input_drift_df.selectExpr(
        "snapshot_date",
        f"row_number() {over(['snapshot_date'], 'round(psi, 12) DESC, feature')} AS drift_rank",
        "model_version",
        "feature",
        "psi",
        "status",
        f"{previous_month_value('psi', ['feature'])} AS previous_psi",
    ).filter(f"drift_rank <= {top_n}")
