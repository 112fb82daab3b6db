"""Point-in-time lookup of champion models.

There is no pointer to the current model that a rerun could overwrite. The champion is always derived from the
promotions up to the requested date, so later promotions never affect an earlier month.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskmart.functions.literals import literal
from riskmart.models.model import CreditModel, load_models
from riskmart.months import Months


@dataclass(frozen=True)
class Champions:
    """Champion models keyed by promotion date."""

    promotions: dict[date, CreditModel]

    @classmethod
    def from_log(cls, entries: DataFrame, bank: DataFrame) -> "Champions":
        """Build the champion history from a promotion log with one entry per training run.

        The latest promotion for each date takes precedence. Entries for models missing from ``bank`` are ignored,
        and a non-promoting entry never revokes a promotion.
        """
        promotions = sorted(
            entries.filter("promoted")
            .select("run_date", "line_no", "challenger")
            .collect()
        )
        model_rows = bank.filter(
            col("model_version").isin([entry.challenger for entry in promotions])
        )
        models = {model.model_version: model for model in load_models(model_rows)}
        return cls(
            {
                entry.run_date: models[entry.challenger]
                for entry in promotions
                if entry.challenger in models
            }
        )

    @property
    def models(self) -> list[CreditModel]:
        """All current and past champions, deduplicated by version."""
        return list(
            {model.model_version: model for model in self.promotions.values()}.values()
        )

    def on(self, as_of: date) -> CreditModel | None:
        """Return the champion on ``as_of``, including any promotion on that date."""
        return self.promotions.get(self._promoted_on(as_of))

    def before(self, run_date: date) -> CreditModel | None:
        """Return the champion that a run on ``run_date`` challenges, excluding that run's own promotion."""
        return self.on(run_date - timedelta(days=1))

    def latest(self) -> CreditModel | None:
        return self.on(date.max)

    def live_in(self, months: Months) -> "Champions":
        """Filter to the promotions in effect for any of ``months``."""
        if months is None:
            return self
        promotion_dates = {self._promoted_on(month) for month in months}
        return Champions(
            {
                day: model
                for day, model in self.promotions.items()
                if day in promotion_dates
            }
        )

    def promoting(self, promotion_date: date, model: CreditModel) -> "Champions":
        """Return a copy with ``model`` promoted on ``promotion_date``."""
        return Champions(self.promotions | {promotion_date: model})

    def describe(self, df: DataFrame) -> DataFrame:
        """Add the champion's ``model_version``, ``model_type`` and ``promoted_on`` as of each row's snapshot date.

        These columns are null for rows before the first promotion.
        """
        return df.selectExpr(
            "*",
            f"string({self._by_month(lambda _, model: model.model_version)}) AS model_version",
            f"string({self._by_month(lambda _, model: model.model_type)}) AS model_type",
            f"date({self._by_month(lambda day, _: day)}) AS promoted_on",
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the champion's ``model_version`` to each row, dropping rows whose month has no champion."""
        eligible = df.filter(
            f"snapshot_date >= {literal(min(self.promotions, default=None))}"
        )
        return self.describe(eligible).drop("model_type", "promoted_on")

    def _promoted_on(self, as_of: date) -> date | None:
        return max((day for day in self.promotions if day <= as_of), default=None)

    def _by_month(self, get_value: Callable[[date, CreditModel], object]) -> str:
        """Build an as-of lookup as a CASE expression to avoid a range join on large tables."""
        cases = [
            f"WHEN snapshot_date >= {literal(day)} THEN {literal(get_value(day, self.promotions[day]))}"
            for day in sorted(self.promotions, reverse=True)
        ]
        return f"CASE {' '.join(cases)} END" if cases else "NULL"
