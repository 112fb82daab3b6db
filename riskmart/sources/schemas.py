"""Schemas of the source tables and the silver layer, as mappings from column name to Spark type."""

from dataclasses import dataclass

CLICK_MEASURES = tuple(f"fe_{i}" for i in range(1, 21))

LEDGER_FIELDS = {
    "loan_id": "string",
    "customer_id": "string",
    "loan_start_date": "date",
    "tenure": "int",
    "installment_num": "int",
    "loan_amt": "double",
    "due_amt": "double",
    "paid_amt": "double",
    "overdue_amt": "double",
    "balance": "double",
}
ARREARS_FIELDS = {
    "mob": "int",
    "installments_missed": "int",
    "first_missed_date": "date",
    "dpd": "int",
}
ATTRIBUTE_FIELDS = {
    "customer_id": "string",
    "customer_name": "string",
    "age": "int",
    "ssn": "string",
    "occupation": "string",
}
FINANCIAL_FIELDS = {
    "customer_id": "string",
    "annual_income": "double",
    "monthly_inhand_salary": "double",
    "num_bank_accounts": "int",
    "num_credit_card": "int",
    "interest_rate": "int",
    "num_of_loan": "int",
    "type_of_loan": "string",
    "delay_from_due_date": "int",
    "num_of_delayed_payment": "int",
    "changed_credit_limit": "double",
    "num_credit_inquiries": "double",
    "credit_mix": "string",
    "outstanding_debt": "double",
    "credit_utilization_ratio": "double",
    "credit_history_age": "double",
    "payment_of_min_amount": "string",
    "total_emi_per_month": "double",
    "amount_invested_monthly": "double",
    "payment_behaviour": "string",
    "monthly_balance": "double",
}
CLICK_FIELDS = {**dict.fromkeys(CLICK_MEASURES, "int"), "customer_id": "string"}

ISSUED_SCORES = {
    "loan_id": "string",
    "customer_id": "string",
    "snapshot_date": "date",
    "model_version": "string",
    "score": "double",
}
MODEL_BANK = {
    "model_version": "string",
    "model_type": "string",
    "train_date": "date",
    "intercept": "double",
    "inputs": """array<struct<feature: string, is_numeric: boolean, cap_low: double, cap_high: double,
        fill_value: double, center: double, spread: double, coefficient: double>>""",
    "nodes": """array<struct<tree_no: int, node_no: int, feature: string, threshold: double,
        left_no: int, right_no: int, leaf_value: double, cover: double>>""",
    "results": "struct<auc_train: double, auc_val: double, auc_test: double, ks_test: double>",
    "selection": "struct<val_auc_logistic: double, val_auc_boosted: double>",
    "hp_params": "string",
}
PROMOTION_LOG = {
    "line_no": "bigint",
    "run_date": "date",
    "challenger": "string",
    "challenger_test_auc": "double",
    "champion_test_auc": "double",
    "promoted": "boolean",
}


@dataclass(frozen=True, eq=False)
class Source:
    """One of the lender's monthly feeds.

    ``name`` is the extract name and ``subject`` is the bronze and silver table name.
    ``fields`` maps each source column to its silver type, and ``derived`` defines the columns added in silver.
    """

    name: str
    subject: str
    fields: dict[str, str]
    derived: dict[str, str]

    @property
    def raw_columns(self) -> dict[str, str]:
        """The raw extract schema: every column is a string except ``received_on``."""
        return {
            **dict.fromkeys(self.fields, "string"),
            "snapshot_date": "string",
            "received_on": "date",
        }

    @property
    def bronze_columns(self) -> dict[str, str]:
        return {**self.raw_columns, "snapshot_date": "date"}

    @property
    def silver_columns(self) -> dict[str, str]:
        return {**self.fields, "snapshot_date": "date", **self.derived}


LOANS = Source("loan_daily", "loans", LEDGER_FIELDS, ARREARS_FIELDS)
ATTRIBUTES = Source("customer_attributes", "attributes", ATTRIBUTE_FIELDS, {})
FINANCIALS = Source("customer_financials", "financials", FINANCIAL_FIELDS, {})
CLICKSTREAM = Source("clickstream", "clickstream", CLICK_FIELDS, {})
SOURCES = (LOANS, ATTRIBUTES, FINANCIALS, CLICKSTREAM)
