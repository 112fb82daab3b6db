"""SQL expressions for loan delinquency."""

_MONEY_TYPE = "decimal(38, 18)"

# The minimum Spark date is just over five million years in the past.
_MAX_LOOKBACK_MONTHS = 60_000_000


def installments_missed(
    overdue: str, due: str, overdue_text: str, due_text: str
) -> str:
    """Return ``ceil(overdue / due)``, or 0 if nothing is due or the count overflows 32 bits.

    The raw amount strings are divided as decimals, since floating point would turn 300.30 / 100.10 into four
    instalments. Amounts that don't fit the decimal type fall back to floating point.
    """
    overdue_dec = f"try_cast({overdue_text} AS {_MONEY_TYPE})"
    due_dec = f"try_cast({due_text} AS {_MONEY_TYPE})"
    missed_count = f"""
        CASE WHEN {due} <= 0 OR {overdue} = 0 THEN 0
             WHEN abs({overdue} / {due}) > 1e10 THEN NULL
             WHEN {overdue_dec} != 0 AND {due_dec} > 0 THEN {overdue_dec} div {due_dec} + int({overdue_dec} % {due_dec} > 0)
             ELSE ceil({overdue} / {due}) END"""
    return f"coalesce(try_cast({missed_count} AS int), 0)"


def first_missed_date(snapshot_date: str, n_missed: str) -> str:
    """Return the date of the oldest unpaid instalment, or null if none was missed."""
    return f"IF({n_missed} > 0 AND {n_missed} <= {_MAX_LOOKBACK_MONTHS}, add_months({snapshot_date}, -{n_missed}), NULL)"


def days_past_due(snapshot_date: str, first_missed: str, overdue: str) -> str:
    """Return calendar days since the first missed payment: 0 if not overdue, null if overdue with nothing due."""
    return f"IF({overdue} > 0, datediff({snapshot_date}, {first_missed}), 0)"


def past_due_flag(dpd: str, threshold: int | str) -> str:
    """Return 1 if days past due is at least the threshold, else 0. Null input returns 0."""
    return f"IF({dpd} >= {threshold}, 1, 0)"
