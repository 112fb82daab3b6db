"""Track stage completion by month so that an interrupted job can resume."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import count, dropwhile

from pyspark.sql import Row, SparkSession

from riskmart.functions.literals import to_ddl
from riskmart.sources.folders import Folder
from riskmart.sources.local import create_local_dataframe

log = logging.getLogger(__name__)

# A stage rebuilds its output for the given months from stored inputs.
Stage = Callable[[Sequence[date]], object]

_ENTRY_COLUMNS = {
    "entry_no": "bigint",
    "stage": "string",
    "month": "date",
    "finished": "boolean",
}


@dataclass(frozen=True)
class ProgressLog:
    """An append-only log of stage completion, with a few rows per job run, stage and month."""

    spark: SparkSession
    path: str

    def run(
        self,
        stages: Mapping[str, Stage],
        months: Sequence[date],
        *,
        resume: bool = False,
        months_at_once: Mapping[str, int] | None = None,
    ) -> None:
        """Run the stages in order. ``months_at_once`` sets each stage's batch size, which defaults to all months.

        With ``resume``, a stage starts at the first month that it or an upstream stage has not finished.
        Months to be reprocessed are marked unfinished first, so a partial overwrite is never treated as complete.

        Failures behave as if months were processed one at a time: all stages finish the months before the failed
        month, and then its error is raised.
        """
        entries = self._entries()
        finished = {(entry.stage, entry.month): entry.finished for entry in entries}
        entry_numbers = count(entries[-1].entry_no + 1 if entries else 1)

        completed_months = set(months) if resume else set()
        pending_months = {}
        for name in stages:
            completed_months = {
                month for month in completed_months if finished.get((name, month))
            }
            pending_months[name] = list(
                dropwhile(completed_months.__contains__, sorted(months))
            )
        invalidated = [
            (name, month)
            for name in stages
            for month in pending_months[name]
            if finished.get((name, month))
        ]
        self._append(next(entry_numbers), invalidated, finished=False)

        failed_month, failure = date.max, None
        for name, stage in stages.items():
            remaining_months = [
                month for month in pending_months[name] if month < failed_month
            ]
            batch_size = (months_at_once or {}).get(name, len(remaining_months))
            while batch := remaining_months[:batch_size]:
                log.info("Running %s for %s to %s", name, batch[0], batch[-1])
                try:
                    stage(batch)
                except Exception as error:
                    if len(batch) == 1:
                        failed_month, failure = batch[0], error
                        break
                    log.warning(
                        "Halving the months to find the one that fails in %s: %r",
                        name,
                        error,
                    )
                    batch_size = len(batch) // 2
                else:
                    self._append(
                        next(entry_numbers),
                        [(name, month) for month in batch],
                        finished=True,
                    )
                    remaining_months = remaining_months[len(batch) :]
        if failure:
            raise failure

    def _entries(self) -> list[Row]:
        if not Folder(self.spark, self.path).exists():
            return []
        return sorted(self.spark.read.json(self.path, to_ddl(_ENTRY_COLUMNS)).collect())

    def _append(
        self, entry_no: int, stage_months: Iterable[tuple[str, date]], *, finished: bool
    ) -> None:
        rows = [(entry_no, stage, month, finished) for stage, month in stage_months]
        if rows:
            create_local_dataframe(self.spark, rows, _ENTRY_COLUMNS).coalesce(
                1
            ).write.mode("append").json(self.path)
