"""Streaming jobs for loan scoring and model monitoring."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskmart.functions.literals import literal
from riskmart.monitoring.drift import SCORE_DRIFT_COLUMNS, DriftMonitor
from riskmart.monitoring.performance import (
    EVALUATION_COLUMNS,
    with_alert_status,
    evaluate_cohorts,
    scores_by_due_month,
    with_labels,
)
from riskmart.months import get_distinct_months
from riskmart.operators import psi
from riskmart.operators.cleaning import clean_loans, filter_valid_month_rows
from riskmart.operators.copies import WEIGHT_COLUMN, collapse
from riskmart.operators.features import feature_store
from riskmart.operators.labels import (
    aggregate_duplicate_labels,
    build_label_store,
    filter_loans_at_mob,
)
from riskmart.operators.unions import union_by_name
from riskmart.plans.mart import DataMart
from riskmart.plans.monitoring import publish_performance
from riskmart.plans.scoring import champion_scores
from riskmart.scratch import checkpoint
from riskmart.sources.local import create_local_dataframe
from riskmart.sources.monthly_table import MonthlyTable
from riskmart.sources.schemas import LOANS
from riskmart.streaming.sinks import StreamJob, get_incremental_join_inputs

_BIN_COLUMNS = {
    "is_discrete": "boolean",
    "cuts": "array<double>",
    "baseline_counts": "array<bigint>",
}
_PAIR_COUNT_COLUMNS = {
    "snapshot_date": "date",
    "cohort_month": "date",
    "model_version": "string",
    "score": "double",
    "label": "int",
    WEIGHT_COLUMN: "bigint",
}


def get_score_drift_table(mart: DataMart) -> MonthlyTable:
    return mart.table("monitoring/score_drift", SCORE_DRIFT_COLUMNS)


def _get_score_drift_state_table(mart: DataMart) -> MonthlyTable:
    """Return the score drift table, including the bin and count columns needed for incremental updates."""
    state_columns = {
        **_BIN_COLUMNS,
        "current_counts": "array<bigint>",
        "through_batch": "bigint",
    }
    return replace(
        get_score_drift_table(mart), columns=SCORE_DRIFT_COLUMNS | state_columns
    )


def score_originations(
    mart: DataMart, ledger: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Score each incoming origination with the champion model for its month. No rows are quarantined.

    Each micro-batch reads only its own months from the silver profile tables and picks up any new model promotions.
    """

    def score_batch(originations: DataFrame, batch_no: int) -> None:
        originations = checkpoint(originations)
        months = get_distinct_months(originations)
        features = feature_store({**mart.read_silver(), LOANS: originations}, months)
        mart.predictions.append_batch(
            champion_scores(features, mart.champions().live_in(months)), batch_no
        )

    new_loans = filter_loans_at_mob(
        clean_loans(filter_valid_month_rows(ledger)), 0
    ).select("loan_id", "customer_id", "snapshot_date", "mob")
    return StreamJob(mart, "scoring", every).start(
        new_loans, score_batch, [mart.predictions]
    )


class _ScoreDriftUpdater:
    """Incrementally updates the drift table from the stored scores and the mart's features and champion models."""

    def __init__(self, mart: DataMart, scores_table: MonthlyTable):
        self.mart = mart
        self.kept = scores_table
        self.table = _get_score_drift_state_table(mart)
        self.basis = self.monitor = self.bins = None

    def refresh(self, batch_no: float = inf) -> None:
        """Update the drift metrics of stale months.

        Stored counts are recomputed if they may include part of ``batch_no``, or if their last batch was compacted.
        """
        batches_by_month = {
            month: self.kept.batches_of(month) for month in self.kept.stored_months()
        }
        latest_batch = {
            month: max(batch_nos, default=-1)
            for month, batch_nos in batches_by_month.items()
        }
        champions = self.mart.champions().live_in(list(latest_batch))
        if not champions.models:
            return
        cache_key = (
            champions,
            self.mart.features.stored_months(),
            self.mart.labels.stored_months(),
        )
        if cache_key != self.basis:
            self.monitor = DriftMonitor.of(
                self.mart.features.read(), self.mart.read_outcomes(), champions
            )
            self.basis, self.bins = cache_key, self.monitor.score_bins()

        # Safe to collect: one row per champion and one per month. Counts stay valid while their bins are unchanged.
        bins = {
            row.model_version: [row[name] for name in _BIN_COLUMNS]
            for row in self.bins.collect()
        }
        versions = {
            month: model.model_version
            for month in latest_batch
            if (model := champions.on(month))
        }
        valid_state = {
            row.snapshot_date: row
            for row in self.table.read().collect()
            if row.model_version == versions.get(row.snapshot_date)
            if row.through_batch < batch_no
            and row.through_batch in batches_by_month[row.snapshot_date]
            if [row[name] for name in _BIN_COLUMNS] == bins.get(row.model_version)
        }
        last_counted_batch = {
            month: valid_state[month].through_batch if month in valid_state else -1
            for month in versions
        }
        if not (
            stale_months := [
                month
                for month in versions
                if last_counted_batch[month] < latest_batch[month]
            ]
        ):
            return
        new_scores = self.kept.read_numbered(stale_months).filter(
            f"batch_no > {_by_month(last_counted_batch)}"
        )
        previous_counts = create_local_dataframe(
            self.mart.spark,
            [valid_state[month] for month in stale_months if month in valid_state],
            self.table.columns,
        )
        counts = union_by_name(
            [
                self.monitor.count_scores(new_scores, self.bins, stale_months),
                previous_counts,
            ]
        )
        drift = psi.with_psi(
            psi.merge_bin_counts(counts, ["snapshot_date", "model_version"]),
            self.bins,
            ["model_version"],
        )
        self.table.replace(
            drift.selectExpr("*", f"{_by_month(latest_batch)} AS through_batch"),
            stale_months,
            regroup=False,
        )


def _by_month(batch_by_month: Mapping[date, int]) -> str:
    return f"CASE snapshot_date {' '.join(f'WHEN {literal(month)} THEN {n}L' for month, n in batch_by_month.items())} END"


def track_score_drift(
    mart: DataMart, scores: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates monthly score drift against the mart's features, labels and champion models.

    All scores are stored, and each micro-batch adds only its own to the monthly counts. If a month's features arrive
    after its scores, or its champion changes, the month is recomputed by the next batch or on the next stream start.
    """
    job = StreamJob(mart, "score_drift", every)
    scores_table = MonthlyTable(
        mart.spark, f"{job.folder}/rows", {"snapshot_date": "date", "score": "double"}
    )
    append_scores = job.appender(scores_table)
    updater = _ScoreDriftUpdater(mart, scores_table)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        append_scores(batch_df, batch_no)
        updater.refresh(batch_no)

    updater.refresh()
    return job.start(
        scores.selectExpr(*scores_table.columns),
        process_batch,
        [scores_table, updater.table],
    )


def track_performance(
    mart: DataMart, ledger: DataFrame, scores: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Join labels to earlier scores, regardless of arrival order, and update performance metrics and alerts.

    Each micro-batch joins only newly matched pairs and adds them to each cohort's counts by score and label. The
    affected cohorts are re-evaluated from those counts, and alert escalation is recomputed from the earliest onward.
    """
    job = StreamJob(mart, "performance", every)
    evaluations_table = mart.table("monitoring/cohort_grades", EVALUATION_COLUMNS)
    counts_table = MonthlyTable(mart.spark, f"{job.folder}/counts", _PAIR_COUNT_COLUMNS)
    append_counts = job.appender(counts_table, collapse)

    def update_performance(
        feed_dfs: Mapping[str, DataFrame], _: Sequence[date], batch_no: int
    ) -> None:
        join_inputs = get_incremental_join_inputs(
            feed_dfs["scores"],
            feed_dfs["labels"],
            ["loan_id", "snapshot_date"],
            batch_no,
        )
        labeled_scores = union_by_name(
            with_labels(due_scores, aggregate_duplicate_labels(labels))
            for due_scores, labels in join_inputs
        )
        append_counts(
            collapse(labeled_scores.selectExpr(*counts_table.columns)), batch_no
        )
        if months := counts_table.months_of_batch(batch_no):
            evaluations_table.replace(
                evaluate_cohorts(counts_table.read(months), mart.bank.read()),
                regroup=False,
            )
            publish_performance(
                mart,
                with_alert_status(evaluations_table.read()).filter(
                    f"snapshot_date >= {literal(months[0])}"
                ),
            )

    feeds = {
        "scores": scores_by_due_month(scores).drop("customer_id"),
        "labels": build_label_store(
            clean_loans(filter_valid_month_rows(ledger))
        ).select("loan_id", "snapshot_date", "label"),
    }
    return job.gather(feeds, update_performance, [evaluations_table])
