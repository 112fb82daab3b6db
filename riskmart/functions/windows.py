"""SQL window clauses and window function expressions."""

from collections.abc import Sequence


def over(partition_by: Sequence[str], order_by: str | None = None) -> str:
    """Build an ``OVER`` clause with the given partition columns and optional ordering."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause})"


def running_window(partition_by: Sequence[str], order_by: str) -> str:
    """Build an ``OVER`` clause whose frame spans from the start of the partition through the current row."""
    return over(
        partition_by, f"{order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )


def previous_month_value(
    value: str, partition_by: Sequence[str], month_col: str = "snapshot_date"
) -> str:
    """Return ``value`` for the previous calendar month in the partition, or null if that month has no row."""
    window = over(partition_by, month_col)
    return f"IF(lag({month_col}) {window} = add_months({month_col}, -1), lag({value}) {window}, NULL)"
