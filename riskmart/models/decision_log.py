"""Promotion decisions stored as JSON Lines, with one record per run date regardless of retries."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskmart.functions.windows import over
from riskmart.models.promotion import PromotionDecision
from riskmart.operators.unions import union_by_name
from riskmart.sources.local import create_local_dataframe
from riskmart.sources.monthly_table import MonthlyTable
from riskmart.sources.schemas import PROMOTION_LOG

_LOG_COLUMNS = {
    **PROMOTION_LOG,
    "attempts": "bigint",
    "promotions": "array<struct<line_no: bigint, challenger: string>>",
}


class DecisionLog:
    """Stores the latest log entry and the attempt count for each run date.

    Each date also retains its promotion history: a model that went live has already scored loans, and a retry
    with a different outcome doesn't undo that.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = MonthlyTable(spark, path, _LOG_COLUMNS, "json", "run_date")

    def run_dates(self) -> list[date]:
        """Return the run dates that have a recorded decision."""
        return self.table.stored_months()

    def record(self, entries: DataFrame) -> None:
        """Upsert log entries by run date, ignoring those at or below the date's stored ``line_no``."""
        incoming = entries.selectExpr(
            *PROMOTION_LOG,
            "1L AS attempts",
            "IF(promoted, array(struct(line_no, challenger)), array()) AS promotions",
            "true AS is_new",
        )
        merged = (
            union_by_name(
                [incoming, self.table.read().selectExpr("*", "false AS is_new")]
            )
            .selectExpr(
                "*",
                f"max(IF(is_new, NULL, line_no)) {over(['run_date'])} AS stored_line_no",
            )
            .filter("NOT is_new OR stored_line_no IS NULL OR line_no > stored_line_no")
            .groupBy("run_date")
            .agg(
                expr(f"max_by(struct({', '.join(PROMOTION_LOG)}), line_no) AS latest"),
                expr("sum(attempts) AS attempts"),
                expr("sort_array(flatten(collect_list(promotions))) AS promotions"),
                expr("bool_or(is_new) AS changed"),
            )
        )
        self.table.replace(
            merged.filter("changed").selectExpr("latest.*", "attempts", "promotions"),
            regroup=False,
        )

    def append(self, decisions: Sequence[PromotionDecision]) -> None:
        """Record new decisions, assigning them the next sequential line numbers."""
        if decisions:
            max_line_no = (
                self.table.read().selectExpr("coalesce(max(line_no), 0)").first()[0]
            )
            entries = [
                asdict(decision) | {"line_no": i}
                for i, decision in enumerate(decisions, max_line_no + 1)
            ]
            self.record(
                create_local_dataframe(self.table.spark, entries, PROMOTION_LOG)
            )

    def promoting_lines(self) -> DataFrame:
        """Return all entries that promoted a model, in the schema expected by ``Champions.from_log``."""
        return self.table.read().selectExpr(
            "run_date", "inline(promotions)", "true AS promoted"
        )

    def timeline(self) -> DataFrame:
        """Return one decision per training run, numbered in date order, with a ``marker`` on promotions."""
        return self.table.read().selectExpr(
            "run_date",
            f"row_number() {over([], 'run_date')} AS decision_no",
            "challenger",
            "challenger_test_auc",
            "champion_test_auc",
            "promoted",
            "attempts",
            "CASE WHEN promoted THEN IF(champion_test_auc IS NULL, 'first model', 'promoted') END AS marker",
        )
