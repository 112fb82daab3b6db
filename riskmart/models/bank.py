"""Model registry stored as a Parquet table, with one row and one partition per model version."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskmart.functions.literals import to_ddl, literal
from riskmart.functions.windows import over
from riskmart.models.model import BOOSTED, LOGISTIC, CreditModel, load_models
from riskmart.models.tuning import SELECTION_MARGIN
from riskmart.operators.accuracy import gini
from riskmart.operators.training_set import SPLITS, SplitBounds
from riskmart.sources.folders import Folder
from riskmart.sources.local import create_local_dataframe
from riskmart.sources.schemas import MODEL_BANK

BANK_COLUMNS = {
    **MODEL_BANK,
    "train_end": "date",
    "val_start": "date",
    "test_start": "date",
    "training_data": "struct<train_rows: bigint, val_rows: bigint, test_rows: bigint, refit_bad_rate: double>",
    "selection_margin": "double",
    "candidates": "array<struct<model_type: string, hp_params: string, auc_val: double, auc_test: double>>",
    "bad_rates": "map<string, double>",
    "library_versions": "map<string, string>",
}


@dataclass(frozen=True)
class ModelBank:
    """Model registry. Each row holds a model with its preprocessor, hyperparameters, dates, row counts and metrics."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        if not Folder(self.spark, self.path).exists():
            return create_local_dataframe(self.spark, [], BANK_COLUMNS)
        return self.spark.read.schema(to_ddl(BANK_COLUMNS)).parquet(self.path)

    def load(self, version: str) -> CreditModel:
        models = load_models(self.read().filter(f"model_version = {literal(version)}"))
        if not models:
            raise KeyError(f"no model {version} in {self.path}")
        return models[0]

    def save(self, *models: CreditModel) -> None:
        """Save each model, overwriting any existing model with the same version."""
        records = [
            asdict(model) | asdict(SplitBounds.for_run(model.train_date))
            for model in models
        ]
        self.save_rows(create_local_dataframe(self.spark, records, BANK_COLUMNS))

    def save_rows(self, df: DataFrame) -> None:
        """Save a DataFrame of model rows. Missing date and count columns are read back as null."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("model_version").parquet(self.path)


def with_training_metadata(models: DataFrame, split_stats: DataFrame) -> DataFrame:
    """Add the split boundaries and row counts of each model's training run from ``summarize_splits`` output."""
    count_exprs = ", ".join(
        f"sum(IF(split_name = '{name}', n, 0)) AS {name}_rows" for name in SPLITS
    )
    run_metadata = split_stats.groupBy(
        expr("run_date AS train_date"), "train_end", "val_start", "test_start"
    ).agg(
        expr(
            f"struct({count_exprs}, try_divide(sum(bads), sum(n)) AS refit_bad_rate) AS training_data"
        )
    )
    return models.join(run_metadata, "train_date", "left")


def list_models(bank: DataFrame) -> DataFrame:
    """Return one summary row per saved model, excluding its fitted parameters."""
    return bank.selectExpr(
        "model_version",
        "model_type",
        "train_date",
        "hp_params",
        "train_end",
        "val_start",
        "test_start",
        "size(inputs) AS n_inputs",
        "size(array_distinct(nodes.tree_no)) AS n_trees",
        "results.auc_val",
        "results.auc_test",
        f"{gini('results.auc_test')} AS gini_test",
        "training_data.*",
    )


def get_audit_records(bank: DataFrame) -> DataFrame:
    """Return one audit row per saved model and candidate family, with metrics, split statistics and library versions.

    Values are reported as saved. Models saved without candidates produce no rows.
    """
    count_cols = [f"training_data.{name}_rows" for name in SPLITS]
    return bank.selectExpr("*", "explode(candidates) AS candidate").selectExpr(
        "candidate.model_type",
        "model_version",
        "candidate.model_type = model_type AS is_chosen",
        "candidate.hp_params",
        "candidate.auc_val",
        "candidate.auc_test",
        "selection_margin",
        *count_cols,
        f"{' + '.join(count_cols)} AS refit_rows",
        *[f"bad_rates['{name}'] AS {name}_bad_rate" for name in SPLITS],
        "training_data.refit_bad_rate",
        "to_json(library_versions) AS library_versions",
    )


def rank_coefficients(bank: DataFrame) -> DataFrame:
    """Rank each logistic model's coefficients by descending magnitude, breaking ties by feature name."""
    rank = f"row_number() {over(['model_version'], 'abs(coefficient) DESC, feature')}"
    return (
        bank.filter(f"model_type = '{LOGISTIC}'")
        .selectExpr("model_version", "inline(inputs)")
        .selectExpr(
            "model_version", f"{rank} AS magnitude_rank", "feature", "coefficient"
        )
    )


def model_selection_summary(bank: DataFrame) -> DataFrame:
    """Report each run's validation AUC gain from boosting and the model type chosen by the selection rule.

    The windows are unpartitioned, but the registry has only one row per training run.
    """
    within_margin = f"val_auc_logistic >= greatest(val_auc_logistic, val_auc_boosted) - {literal(SELECTION_MARGIN)}"
    return (
        bank.selectExpr(
            "model_version", "train_date AS run_date", "model_type", "selection.*"
        )
        .selectExpr(
            "model_version",
            "run_date",
            "val_auc_boosted - val_auc_logistic AS boosted_lead",
            f"IF({within_margin}, '{LOGISTIC}', '{BOOSTED}') AS rule_choice",
            "model_type",
        )
        .selectExpr(
            "*",
            f"count(1) {over([])} AS runs",
            f"count_if(boosted_lead > 0) {over([])} AS runs_led",
            f"row_number() {over([], 'boosted_lead DESC, run_date')} = 1 AS is_largest_lead",
        )
    )
