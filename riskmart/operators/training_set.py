"""Point-in-time training sets of labelled loans, with temporal train/validation/test splits."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmart.functions.literals import literal
from riskmart.months import add_months
from riskmart.operators.copies import mean, select_with_weight, weighted_sum_expr
from riskmart.operators.joins import join_splitting_hot_keys
from riskmart.operators.labels import LABEL_LAG
from riskmart.sources.local import create_local_dataframe

SPLITS = ("train", "val", "test")


@dataclass(frozen=True)
class SplitBounds:
    """A run's split boundaries by origination month: test is the latest labelled period, preceded by validation."""

    run_date: date
    train_end: date
    val_start: date
    test_start: date

    @classmethod
    def for_run(
        cls,
        run_date: date,
        lag: int = LABEL_LAG,
        test_months: int = 1,
        val_months: int = 1,
    ) -> "SplitBounds":
        test_start = add_months(run_date, 1 - lag - test_months)
        val_start = add_months(test_start, -val_months)
        return cls(run_date, add_months(val_start, -1), val_start, test_start)

    @property
    def split_name(self) -> str:
        """SQL expression for a row's split. Dates between splits yield null so that unassigned rows can be detected."""
        return _split_name_expr(
            literal(self.train_end), literal(self.val_start), literal(self.test_start)
        )


def _split_name_expr(train_end: str, val_start: str, test_start: str) -> str:
    return f"""
        CASE WHEN snapshot_date >= {test_start} THEN 'test'
             WHEN snapshot_date >= {val_start} THEN 'val'
             WHEN snapshot_date <= {train_end} THEN 'train' END"""


def build_labelled_loans(
    features: DataFrame, labels: DataFrame, run_date: date | None, lag: int = LABEL_LAG
) -> DataFrame:
    """Join feature rows at least ``lag`` months old to the labels known as of ``run_date``.

    A loan's labels and features have different dates, so the join key is ``loan_id`` alone and duplicates
    fan out. ``usable_from`` is the first run date on which a row is available, so earlier runs can reuse the join.
    If ``run_date`` is None, all joined rows are returned.
    """
    if run_date is not None:
        labels = labels.filter(f"snapshot_date <= {literal(run_date)}")
        features = features.filter(
            f"snapshot_date <= {literal(add_months(run_date, -lag))}"
        )
    outcomes = select_with_weight(
        labels, "loan_id", "label", "snapshot_date AS label_date"
    )
    return (
        join_splitting_hot_keys(features, outcomes, ["loan_id"])
        .selectExpr(
            "*",
            f"greatest(label_date, add_months(snapshot_date, {lag})) AS usable_from",
        )
        .drop("label_date")
    )


def assign_temporal_splits(labelled: DataFrame, bounds: SplitBounds) -> DataFrame:
    """Filter ``build_labelled_loans`` output to rows available on the run date and add ``split_name``."""
    available = labelled.filter(f"usable_from <= {literal(bounds.run_date)}")
    return available.selectExpr("*", f"{bounds.split_name} AS split_name")


def training_set(features: DataFrame, labels: DataFrame, run_date: date) -> DataFrame:
    """Build the training and evaluation data for ``run_date``: features, ``label`` and ``split_name``."""
    labelled = build_labelled_loans(features, labels, run_date)
    return assign_temporal_splits(labelled, SplitBounds.for_run(run_date)).drop(
        "usable_from"
    )


def explode_by_run(labelled: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Repeat each row for every ``run_date`` on which it is available."""
    exploded = labelled.selectExpr(
        "*", f"explode(CAST({literal(run_dates)} AS array<date>)) AS run_date"
    )
    return exploded.filter("usable_from <= run_date")


def get_holdout_rows(labelled: DataFrame, lag: int = LABEL_LAG) -> DataFrame:
    """Return the test rows for all runs. Each row is in at most one run's test set, identified by ``run_date``."""
    holdout = labelled.filter(f"usable_from = add_months(snapshot_date, {lag})")
    return holdout.withColumnRenamed("usable_from", "run_date")


def profile_cohorts(training_df: DataFrame) -> DataFrame:
    """Compute the row count, bad rate and clickstream coverage per origination month."""
    return training_df.groupBy("snapshot_date").agg(
        expr(weighted_sum_expr(training_df)).alias("n"),
        expr(mean(training_df, "label")).alias("bad_rate"),
        expr(mean(training_df, "int(has_clickstream_history)")).alias(
            "clickstream_coverage"
        ),
    )


def summarize_splits(labelled: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return bounds, row count ``n``, ``bads``, cohort months and bad rate per run and split, including empty splits.

    Loans are pre-aggregated by cohort, so only the counts are exploded per run.
    """
    bounds_schema = dict.fromkeys(
        ("run_date", "train_end", "val_start", "test_start"), "date"
    )
    splits = create_local_dataframe(
        labelled.sparkSession,
        [
            asdict(SplitBounds.for_run(run_date)) | {"split_name": name}
            for run_date in run_dates
            for name in SPLITS
        ],
        bounds_schema | {"split_name": "string"},
    )
    cohorts = labelled.groupBy("usable_from", "snapshot_date").agg(
        expr(weighted_sum_expr(labelled)).alias("n"),
        expr(weighted_sum_expr(labelled, "label")).alias("bads"),
    )
    cohorts_by_run = explode_by_run(cohorts, run_dates).withColumnRenamed(
        "run_date", "seen_on"
    )
    join_condition = expr(
        f"seen_on = run_date AND split_name = {_split_name_expr('train_end', 'val_start', 'test_start')}"
    )
    return (
        splits.join(cohorts_by_run, join_condition, "left")
        .groupBy("run_date", "split_name", "train_end", "val_start", "test_start")
        .agg(
            expr("coalesce(sum(n), 0) AS n"),
            expr("coalesce(sum(bads), 0) AS bads"),
            expr(
                "sort_array(collect_set(date_format(snapshot_date, 'yyyy-MM'))) AS cohort_months"
            ),
            expr("sum(bads) / sum(n) AS bad_rate"),
        )
    )
