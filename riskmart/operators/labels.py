"""Loan default labels."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmart.functions.arrears import past_due_flag
from riskmart.operators.copies import collapse

LABEL_COLUMNS = {
    "loan_id": "string",
    "customer_id": "string",
    "label": "int",
    "label_def": "string",
    "snapshot_date": "date",
}


@dataclass(frozen=True)
class LabelRule:
    """A loan is labelled bad if it is at least ``dpd`` days past due at ``mob`` months on book."""

    dpd: int = 30
    mob: int = 6

    @property
    def name(self) -> str:
        return f"{self.dpd}dpd_{self.mob}mob"


DEFAULT_RULE = LabelRule()

# Months from a loan's origination until its label is known.
LABEL_LAG = DEFAULT_RULE.mob


def filter_loans_at_mob(loans: DataFrame, mob: int) -> DataFrame:
    """Return the ledger rows at ``mob`` months on book, where 0 is origination."""
    return loans.filter(f"mob = {mob}")


def build_label_store(loans: DataFrame, rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    """Return one label per ledger row at the rule's month on book, dated when the outcome was observed.

    Only that snapshot is used: a loan that was delinquent earlier but has since cured is labelled good.
    """
    return filter_loans_at_mob(loans, rule.mob).selectExpr(
        "loan_id",
        "customer_id",
        f"{past_due_flag('dpd', rule.dpd)} AS label",
        f"'{rule.name}' AS label_def",
        "snapshot_date",
    )


def aggregate_duplicate_labels(labels: DataFrame) -> DataFrame:
    """Aggregate duplicate labels into at most two weighted rows per loan and month.

    Join against this result when the join output will only be aggregated.
    """
    return collapse(labels.select("loan_id", "snapshot_date", "label"))


def compute_default_rates(
    labels: DataFrame, rule: LabelRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the label count, bad count and bad rate per origination month."""
    return labels.groupBy(
        expr(f"add_months(snapshot_date, -{rule.mob}) AS cohort_month")
    ).agg(
        expr("count(1) AS n"),
        expr("sum(label) AS bads"),
        expr("avg(label) AS bad_rate"),
    )
