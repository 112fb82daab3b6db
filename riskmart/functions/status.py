"""Status levels for model monitoring: ``ok``, ``watch`` and ``act``."""

# Population stability index (PSI) thresholds: watch at or above the first, act above the second.
PSI_WATCH = 0.10
PSI_ACT = 0.25


def psi_status(psi: str) -> str:
    """Return ``ok`` below `PSI_WATCH`, ``watch`` up to and including `PSI_ACT`, else ``act``."""
    return f"CASE WHEN {psi} < {PSI_WATCH}D THEN 'ok' WHEN {psi} <= {PSI_ACT}D THEN 'watch' ELSE 'act' END"


def status_above(value: str, watch_threshold: float, act_threshold: float) -> str:
    """Return ``act`` or ``watch`` if the value strictly exceeds that threshold, else ``ok`` (including for null)."""
    return f"CASE WHEN {value} > {act_threshold}D THEN 'act' WHEN {value} > {watch_threshold}D THEN 'watch' ELSE 'ok' END"


def worst_status(status: str) -> str:
    """Return an aggregate expression for the most severe status in a group."""
    return f"max_by({status}, array_position(array('ok', 'watch', 'act'), {status}))"
