"""Handle late-arriving data by rebuilding only the affected monthly partitions."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from riskmart.concurrency import map_concurrently, run_concurrently
from riskmart.functions.literals import literal
from riskmart.months import shift_months
from riskmart.operators.cleaning import filter_valid_month_rows
from riskmart.operators.lookback import LOOKBACK_MONTHS
from riskmart.operators.profiling import monthly_rows
from riskmart.operators.unions import union_with_table_name
from riskmart.plans.datamart import (
    build_bronze,
    build_features,
    build_labels,
    build_silver,
)
from riskmart.plans.mart import DataMart
from riskmart.sources.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS, Source


@dataclass(frozen=True)
class LateRows:
    """Counts of late-arriving rows by source and month."""

    counts: dict[tuple[Source, date], int]

    @classmethod
    def find(
        cls, extracts: Mapping[Source, DataFrame], received_from: date
    ) -> "LateRows":
        """Count rows received on or after ``received_from``. Requires only ``received_on`` and ``snapshot_date``."""
        sources_by_name = {source.name: source for source in extracts}
        is_late = f"received_on >= {literal(received_from)}"
        late_dfs = {source.name: df.filter(is_late) for source, df in extracts.items()}
        monthly_counts = union_with_table_name(
            late_dfs, "source", lambda df: monthly_rows(filter_valid_month_rows(df))
        ).collect()
        return cls(
            {
                (sources_by_name[row.source], row.snapshot_date): row.row_count
                for row in monthly_counts
            }
        )

    def months(self, *sources: Source) -> list[date]:
        """Return the months in which any of ``sources`` has late-arriving rows."""
        return sorted({month for source, month in self.counts if source in sources})

    def rows_in(self, month: date) -> int:
        return sum(
            row_count
            for (_, snapshot_date), row_count in self.counts.items()
            if snapshot_date == month
        )

    @property
    def label_months(self) -> list[date]:
        return self.months(LOANS)

    @property
    def feature_months(self) -> list[date]:
        """Feature months to rebuild. Late clickstream affects the months whose lookback includes it, not its own."""
        downstream_months = shift_months(
            self.months(CLICKSTREAM), range(1, LOOKBACK_MONTHS + 1)
        )
        return sorted({*self.months(LOANS, ATTRIBUTES, FINANCIALS), *downstream_months})


def restate_gold(
    mart: DataMart,
    silver: Mapping[Source, DataFrame],
    late_rows: LateRows,
    through: date,
) -> None:
    """Rebuild the affected gold months up to ``through`` from ``silver``, which must include the late rows."""
    run_concurrently(
        mart.spark,
        lambda: build_labels(
            mart,
            silver[LOANS],
            [month for month in late_rows.label_months if month <= through],
        ),
        lambda: build_features(
            mart,
            silver,
            [month for month in late_rows.feature_months if month <= through],
        ),
    )


def restate(
    mart: DataMart,
    extracts: Mapping[Source, DataFrame],
    received_from: date,
    through: date,
) -> LateRows:
    """Rebuild the affected months in every layer from the full extracts, for a mart built up to ``through``."""
    late_rows = LateRows.find(extracts, received_from)

    def reload_source(source: Source) -> None:
        if months := [month for month in late_rows.months(source) if month <= through]:
            build_bronze(mart, {source: extracts[source]}, months)
            build_silver(mart, months, [source])

    map_concurrently(mart.spark, reload_source, extracts)
    restate_gold(mart, mart.read_silver(), late_rows, through)
    return late_rows
