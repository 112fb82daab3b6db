"""Feature store columns used as model inputs."""

from riskmart.operators.features import (
    CREDIT_FLAGS,
    ENGINEERED_FEATURES,
    OCCUPATION_FLAGS,
)
from riskmart.sources.schemas import CLICK_MEASURES, FINANCIALS

_NUMERIC_FINANCIAL_COLUMNS = tuple(
    name for name, dtype in FINANCIALS.fields.items() if dtype != "string"
)

NUMERIC_INPUTS = (
    "age",
    *_NUMERIC_FINANCIAL_COLUMNS,
    *ENGINEERED_FEATURES,
    *CLICK_MEASURES,
)

# Occupation is excluded from production models: the feature ablation shows a negligible accuracy gain.
MODEL_INPUTS = (*NUMERIC_INPUTS, *CREDIT_FLAGS)
INPUTS_WITH_OCCUPATION = (*MODEL_INPUTS, *OCCUPATION_FLAGS)


def feature_group(feature: str, is_numeric: bool) -> str:
    """Return the group label used for a feature in reports."""
    if feature in CLICK_MEASURES:
        return "Clickstream (anonymous)"
    if feature in ENGINEERED_FEATURES:
        return "Engineered ratios"
    return "Profile and financial numbers" if is_numeric else "Credit and payment flags"
