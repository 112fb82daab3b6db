"""Training data queries: labelled loans, dataset splits and feature preprocessing."""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from riskmart.errors import DataCheckError
from riskmart.models import preprocessing
from riskmart.models.inputs import MODEL_INPUTS, NUMERIC_INPUTS
from riskmart.models.training_data import ROW_COLUMNS, TrainingData
from riskmart.operators import distributions
from riskmart.operators import training_set as splits
from riskmart.operators.accuracy import compute_feature_discrimination
from riskmart.operators.copies import (
    WEIGHT_COLUMN,
    collapse,
    explode_weighted_rows,
    select_with_weight,
)
from riskmart.operators.long_form import add_missing_features, melt, with_feature_names
from riskmart.queries.book import RUN_DATE, TRAINING_RUNS, LoanBook
from riskmart.scratch import checkpoint, create_scratch_folder
from riskmart.sources.local import create_local_dataframe

log = logging.getLogger(__name__)


def _get_train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return LoanBook(spark, data_dir).training_set().filter("split_name = 'train'")


def _checkpoint_train_split(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    return checkpoint(select_with_weight(_get_train_split(spark, data_dir), *features))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's labelled loans with their split and unprocessed features."""
    return (
        LoanBook(spark, data_dir)
        .training_rows()
        .selectExpr(*ROW_COLUMNS, "has_clickstream_history", *MODEL_INPUTS)
    )


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled loan count, bad rate and clickstream coverage by origination month."""
    return splits.profile_cohorts(LoanBook(spark, data_dir).training_set())


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds, size, months and bad rate of each split for every scheduled training run."""
    return splits.summarize_splits(
        LoanBook(spark, data_dir).labelled(), TRAINING_RUNS
    ).drop("bads")


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics and exact percentiles for each numeric feature on the training split."""
    return distributions.describe(
        _checkpoint_train_split(spark, data_dir, NUMERIC_INPUTS), NUMERIC_INPUTS
    )


def approx_feature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of each numeric feature for every month in the feature store."""
    features = LoanBook(spark, data_dir).counted_features()
    return distributions.compute_approx_percentiles(
        features, NUMERIC_INPUTS, ["snapshot_date"]
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's univariate discrimination between bad and good loans on the training split."""
    return compute_feature_discrimination(
        _get_train_split(spark, data_dir), MODEL_INPUTS
    )


def preprocessor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each feature's caps, fill value and scaling on the training split, then save and reload them."""
    path = f"{create_scratch_folder(spark, 'preprocessor')}/statistics"
    fitted = preprocessing.fit_preprocessor(
        _checkpoint_train_split(spark, data_dir, MODEL_INPUTS), MODEL_INPUTS
    )
    preprocessing.save_preprocessor(spark, fitted, path)
    reloaded = preprocessing.load_preprocessor(spark, path)
    return create_local_dataframe(
        spark, map(asdict, reloaded), preprocessing.PREPROCESSOR_COLUMNS
    )


def approx_preprocessor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return preprocessing statistics for the numeric features, using approximate caps and medians."""
    long_df = melt(
        _checkpoint_train_split(spark, data_dir, NUMERIC_INPUTS), NUMERIC_INPUTS
    )
    stats_df = add_missing_features(
        preprocessing.sketched_statistics(long_df, ["feature_no"]), NUMERIC_INPUTS
    )
    return stats_df.selectExpr(
        "feature", "coalesce(n - null_rows, 0) AS n", *preprocessing.STATISTICS
    )


def preprocessor_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model matrix for all three splits, preprocessed with the training split's statistics.

    The matrix must contain every feature and no nulls. If validation fails, e.g. because a feature has no training
    values, the error is logged and an empty DataFrame is returned.
    """
    data = TrainingData.of(LoanBook(spark, data_dir).training_set(), RUN_DATE)
    preprocessor = preprocessing.fit_preprocessor(data.split("train"), MODEL_INPUTS)
    matrix = preprocessing.apply_preprocessor(
        data.rows, preprocessor, [*ROW_COLUMNS, WEIGHT_COLUMN]
    )
    try:
        preprocessing.validate_matrix(matrix, preprocessor)
    except DataCheckError as error:
        log.error("No model matrix for %s: %s", RUN_DATE, error)
        matrix = matrix.filter("false")
    return explode_weighted_rows(matrix)


def preprocessor_refit_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled run's final preprocessing statistics. Value counts are computed once for all runs."""
    long_df = melt(
        LoanBook(spark, data_dir).labelled(), NUMERIC_INPUTS, ["usable_from"]
    )
    counts_by_run_df = splits.explode_by_run(
        checkpoint(collapse(long_df)), TRAINING_RUNS
    )
    stats_df = preprocessing.exact_statistics(
        counts_by_run_df, ["run_date", "feature_no"]
    )
    named_stats_df = with_feature_names(stats_df, NUMERIC_INPUTS)
    return named_stats_df.select(
        "run_date", "feature", "n", "null_rows", *preprocessing.STATISTICS
    )
