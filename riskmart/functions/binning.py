"""SQL expressions for decile binning."""

from fractions import Fraction

# The minimum, the nine deciles and the maximum.
DECILE_POINTS = tuple(Fraction(step, 10) for step in range(11))


def inner_edges(quantiles: str) -> str:
    """Return bin edges by deduplicating a sorted quantile array and dropping its first and last values."""
    distinct_quantiles = f"array_distinct({quantiles})"
    return (
        f"slice({distinct_quantiles}, 2, greatest(size({distinct_quantiles}) - 2, 0))"
    )


def count_edges(edges: str, comparison: str, value: str, max_edges: int = 9) -> str:
    """Count how many of the first ``max_edges`` edges satisfy ``edge <comparison> value``.

    The comparisons are unrolled because Spark interprets lambdas (no codegen) and this runs once per row.
    """
    return (
        "("
        + " + ".join(
            f"IF(get({edges}, {index}) {comparison} {value}, 1, 0)"
            for index in range(max_edges)
        )
        + ")"
    )
