"""Calendar month utilities. A month is represented by its first day."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskmart.functions.literals import literal
from riskmart.sources.local import create_local_dataframe

# The months a job processes. None means all months in its input.
Months = Sequence[date] | None


def add_months(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_range(start: date, end: date) -> list[date]:
    """Return month starts from the month of ``start`` through ``end``, or an empty list if the range is reversed."""
    count = (end.year - start.year) * 12 + end.month - start.month + 1
    return (
        [add_months(start, offset) for offset in range(count)] if start <= end else []
    )


def shift_months(months: Iterable[date], offsets: Sequence[int]) -> list[date]:
    """Shift each of ``months`` by each of ``offsets`` and return the distinct results, sorted."""
    return sorted({add_months(month, offset) for month in months for offset in offsets})


def filter_by_months(
    df: DataFrame, months: Months, column: str = "snapshot_date"
) -> DataFrame:
    """Filter to rows dated in ``months``. On a stored table this enables partition pruning."""
    if months is None:
        return df
    return df.filter(
        f"{column} IN ({', '.join(map(literal, months))})" if months else "false"
    )


def get_distinct_months(df: DataFrame, column: str = "snapshot_date") -> list[date]:
    """Return the sorted distinct months in ``df``. Month cardinality is low, so collecting is safe."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def build_month_spine(
    spark: SparkSession, months: Sequence[date], column: str = "snapshot_date"
) -> DataFrame:
    """Build a date spine with one row per month, so reports can include months without data."""
    return create_local_dataframe(
        spark, [(month,) for month in months], {column: "date"}
    )
