"""Point-in-time features: what was known about the customer in a loan's origination month."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmart.functions import encoding
from riskmart.functions.literals import alias_expressions
from riskmart.months import Months, filter_by_months
from riskmart.operators.copies import WEIGHT_COLUMN, collapse
from riskmart.operators.joins import join_splitting_hot_keys
from riskmart.operators.labels import filter_loans_at_mob
from riskmart.operators.lookback import LOOKBACK_MONTHS, compute_lookback_means
from riskmart.operators.unions import union_by_name
from riskmart.sources.schemas import (
    ATTRIBUTES,
    CLICK_MEASURES,
    CLICKSTREAM,
    FINANCIALS,
    LOANS,
    Source,
)

APPLICATION_KEY = ["customer_id", "snapshot_date"]
PII_COLUMNS = ("customer_name", "ssn")

# Categories to encode as indicator columns. Spellings must match the source feeds.
OCCUPATIONS = (
    "Accountant",
    "Architect",
    "Developer",
    "Doctor",
    "Engineer",
    "Entrepreneur",
    "Journalist",
    "Lawyer",
    "Manager",
    "Mechanic",
    "Media_Manager",
    "Musician",
    "Scientist",
    "Teacher",
    "Writer",
)
CREDIT_MIXES = ("Good", "Standard", "Bad")
MINIMUM_PAYMENT_ANSWERS = ("Yes", "No", "NM")
SPEND_LEVELS = {"spend_high": "High_spent", "spend_low": "Low_spent"}
PAYMENT_SIZES = {
    "payment_small": "Small_value",
    "payment_medium": "Medium_value",
    "payment_large": "Large_value",
}

ENGINEERED_FEATURES = {
    "num_fin_products": "num_bank_accounts + num_credit_card + num_of_loan",
    "emi_to_salary": encoding.safe_ratio(
        "total_emi_per_month", "monthly_inhand_salary"
    ),
    "debt_to_salary": encoding.safe_ratio("outstanding_debt", "monthly_inhand_salary"),
}
OCCUPATION_FLAGS = encoding.one_hot("occupation", OCCUPATIONS)
CREDIT_FLAGS = {
    **encoding.one_hot("credit_mix", CREDIT_MIXES),
    **encoding.one_hot("payment_of_min_amount", MINIMUM_PAYMENT_ANSWERS),
    **encoding.prefix_flags("payment_behaviour", SPEND_LEVELS),
    **encoding.substring_flags("payment_behaviour", PAYMENT_SIZES),
}


def _exclude_pii(columns: Mapping[str, str]) -> dict[str, str]:
    return {name: dtype for name, dtype in columns.items() if name not in PII_COLUMNS}


_APPLICANT_COLUMNS = {
    "customer_id": "string",
    "snapshot_date": "date",
    **ATTRIBUTES.fields,
    **FINANCIALS.fields,
}
PROFILE_COLUMNS = _exclude_pii(_APPLICANT_COLUMNS)
BASE_FEATURE_COLUMNS = {
    "loan_id": "string",
    **_APPLICANT_COLUMNS,
    **dict.fromkeys(CLICK_MEASURES, "double"),
    "clickstream_months_used": "int",
    "has_clickstream_history": "boolean",
}
FEATURE_COLUMNS = {
    **_exclude_pii(BASE_FEATURE_COLUMNS),
    "num_fin_products": "int",
    "emi_to_salary": "double",
    "debt_to_salary": "double",
    **dict.fromkeys(OCCUPATION_FLAGS | CREDIT_FLAGS, "int"),
}


def applicant_profiles(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Join attributes to financials on customer and month. Duplicate keys fan out."""
    return join_splitting_hot_keys(attributes, financials, APPLICATION_KEY)


def _join_feature_sources(
    originations: DataFrame,
    attributes: DataFrame,
    financials: DataFrame,
    means: DataFrame,
) -> DataFrame:
    """Join the feature sources with three skew-aware joins, since no table has a unique join key.

    Each join shuffles the intermediate result, so narrow tables are joined first and wide tables last.
    """
    click_history = means.withColumnRenamed("target_month", "snapshot_date")
    applicants = applicant_profiles(
        join_splitting_hot_keys(originations, attributes, APPLICATION_KEY), financials
    )
    return join_splitting_hot_keys(
        applicants, click_history, APPLICATION_KEY, "left"
    ).selectExpr(
        "* EXCEPT (clickstream_months_used)",
        "coalesce(clickstream_months_used, 0) AS clickstream_months_used",
        "clickstream_months_used IS NOT NULL AS has_clickstream_history",
    )


def _get_originations(loans: DataFrame) -> DataFrame:
    return filter_loans_at_mob(loans, 0).select("loan_id", *APPLICATION_KEY)


def _model_feature_exprs() -> list[str]:
    exprs = {name: name for name in FEATURE_COLUMNS}
    exprs |= {measure: f"coalesce({measure}, 0)" for measure in CLICK_MEASURES}
    return alias_expressions(
        exprs | ENGINEERED_FEATURES | OCCUPATION_FLAGS | CREDIT_FLAGS
    )


def base_features(
    silver: Mapping[Source, DataFrame],
    months: Months = None,
    lookback: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Return one row per loan originated in ``months`` and matching profile, with clickstream lookback means.

    Loans without a profile are dropped; loans without clickstream are kept, with null means.
    """
    loans, attributes, financials = (
        filter_by_months(silver[source], months)
        for source in (LOANS, ATTRIBUTES, FINANCIALS)
    )
    means = compute_lookback_means(silver[CLICKSTREAM], months, lookback, attributes)
    return _join_feature_sources(
        _get_originations(loans), attributes, financials, means
    ).selectExpr(*BASE_FEATURE_COLUMNS)


def feature_store(
    silver: Mapping[Source, DataFrame],
    months: Months = None,
    lookback: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Build model-ready features: drop PII, zero-fill missing clickstream, and add ratios and flags."""
    return base_features(silver, months, lookback).selectExpr(*_model_feature_exprs())


def build_weighted_feature_store(silver: Mapping[Source, DataFrame]) -> DataFrame:
    """Build the feature store for aggregate queries: duplicates multiply the ``copies`` weight instead of fanning out."""
    sources = [
        _get_originations(silver[LOANS]),
        silver[ATTRIBUTES].drop(*PII_COLUMNS),
        silver[FINANCIALS],
    ]
    weighted = [
        collapse(df).withColumnRenamed(WEIGHT_COLUMN, f"copies_{i}")
        for i, df in enumerate(sources)
    ]
    joined = _join_feature_sources(
        *weighted,
        compute_lookback_means(silver[CLICKSTREAM], applications=silver[ATTRIBUTES]),
    )
    return joined.selectExpr(
        *_model_feature_exprs(), f"copies_0 * copies_1 * copies_2 AS {WEIGHT_COLUMN}"
    )


def compute_join_coverage(
    loans: DataFrame, attributes: DataFrame, financials: DataFrame
) -> DataFrame:
    """Count the originations per month that the feature store's inner joins drop or duplicate.

    The three tables are counted per application instead of joined, which avoids fan-out on duplicate keys.
    """
    tables = {
        "loans": filter_loans_at_mob(loans, 0),
        "attributes": attributes,
        "financials": financials,
    }
    tagged = union_by_name(
        df.selectExpr(*APPLICATION_KEY, f"'{name}' AS origin")
        for name, df in tables.items()
    )
    applications = (
        tagged.filter("origin = 'loans' OR customer_id IS NOT NULL")
        .groupBy(*APPLICATION_KEY)
        .agg(*[expr(f"count_if(origin = '{name}') AS {name}") for name in tables])
        .filter("loans > 0")
    )
    return applications.groupBy("snapshot_date").agg(
        expr("sum(loans) AS originations"),
        expr("sum(IF(attributes = 0, loans, 0)) AS no_attributes"),
        expr("sum(IF(financials = 0, loans, 0)) AS no_financials"),
        expr("sum(IF(attributes * financials = 0, loans, 0)) AS lost"),
        expr("sum(IF(attributes * financials = 1, loans, 0)) AS matched_once"),
        expr("sum(IF(attributes * financials > 1, loans, 0)) AS multiplied"),
        expr("sum(loans * attributes * financials) AS feature_rows"),
    )
