"""Ratios and binary flags for model features. Category lists are fixed, so nothing is fitted to the data."""

from collections.abc import Mapping, Sequence

from riskmart.functions.literals import literal


def safe_ratio(numerator: str, denominator: str) -> str:
    """Return the ratio if the denominator is positive, else null."""
    return f"IF({denominator} > 0, {numerator} / {denominator}, NULL)"


def one_hot(column: str, categories: Sequence[str]) -> dict[str, str]:
    """One-hot encode a column as ``<column>_<category>`` flags. Case-sensitive; unknown values give all zeros."""
    return {
        f"{column}_{category.lower()}": f"IF({column} = {literal(category)}, 1, 0)"
        for category in categories
    }


def prefix_flags(column: str, prefixes: Mapping[str, str]) -> dict[str, str]:
    """Return a named flag per prefix, set to 1 if the column starts with that prefix."""
    return {
        name: f"IF(startswith({column}, {literal(prefix)}), 1, 0)"
        for name, prefix in prefixes.items()
    }


def substring_flags(column: str, substrings: Mapping[str, str]) -> dict[str, str]:
    """Return a named flag per substring, set to 1 if the column contains that substring."""
    return {
        name: f"IF(contains({column}, {literal(substring)}), 1, 0)"
        for name, substring in substrings.items()
    }
