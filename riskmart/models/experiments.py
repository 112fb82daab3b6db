"""Grid search, feature ablation and refit experiments. Each fits new models and returns a small report table."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from itertools import chain

from pyspark.sql import DataFrame

from riskmart.errors import UntrainableError
from riskmart.models.fitting import fit_feature_sets
from riskmart.models.settings import BoostedSetting, LogisticSetting, Setting
from riskmart.models.training_data import TrainingData
from riskmart.models.tuning import (
    GRID,
    best_per_family,
    run_trials,
    simplest_good_enough,
)
from riskmart.operators.training_set import SPLITS
from riskmart.sources.local import create_local_dataframe

log = logging.getLogger(__name__)

UNTUNED_SETTINGS = (LogisticSetting(), BoostedSetting())

_GRID_COLUMNS = {
    "model_type": "string",
    "setting_no": "int",
    "c": "double",
    "max_depth": "int",
    "n_trees": "int",
    "learning_rate": "double",
    "min_child_weight": "int",
    "val_auc": "double",
    "is_best": "boolean",
    "is_chosen": "boolean",
}
_ABLATION_COLUMNS = {
    "model_type": "string",
    "feature_set": "string",
    "split_name": "string",
    "n_inputs": "int",
    "n": "bigint",
    "bads": "bigint",
    "auc": "double",
    "gini": "double",
    "ks": "double",
}
_REFIT_COLUMNS = {
    "model_type": "string",
    "fit_rows": "bigint",
    "test_rows": "bigint",
    "auc_train": "double",
    "auc_test": "double",
    "gini_test": "double",
    "ks_test": "double",
}


def grid_report(data: TrainingData, grid: Sequence[Setting] = GRID) -> DataFrame:
    """Report each hyperparameter setting's validation AUC, flagging the best per family and the selected setting.

    AUCs are null if tuning is not possible.
    """
    try:
        (trials,) = run_trials([data], grid)
    except UntrainableError as exc:
        log.warning("No setting was tried: %s", exc)
        trials = []
    best_trials = best_per_family(trials)
    selected_setting = (
        simplest_good_enough(best_trials).setting if best_trials else None
    )
    val_aucs = {trial.setting: trial.val_auc for trial in trials}
    setting_counts = Counter()
    rows = []
    for setting in grid:
        setting_counts[setting.model_type] += 1
        rows.append(
            {
                "model_type": setting.model_type,
                "setting_no": setting_counts[setting.model_type],
                **asdict(setting),
                "val_auc": val_aucs.get(setting),
                "is_best": any(
                    trial.setting == setting for trial in best_trials.values()
                ),
                "is_chosen": setting == selected_setting,
            }
        )
    return create_local_dataframe(data.rows.sparkSession, rows, _GRID_COLUMNS)


def ablation_report(
    data: TrainingData,
    feature_sets: Mapping[str, Sequence[str]],
    settings: Sequence[Setting] = UNTUNED_SETTINGS,
) -> DataFrame:
    """Fit each setting on each named feature set and evaluate it on every split.

    Returns an empty DataFrame if no model can be fitted.
    """
    spark = data.rows.sparkSession
    feature_lists = [features or data.features for features in feature_sets.values()]
    try:
        pool = data.pool(
            ["train"], settings, list(dict.fromkeys(chain(*feature_lists)))
        )
    except UntrainableError as exc:
        log.warning("No feature set was tried: %s", exc)
        return create_local_dataframe(spark, [], _ABLATION_COLUMNS)
    fitted = [
        (name, replace(model, model_version=f"{name}_{model.model_version}"))
        for name, models in zip(
            feature_sets, fit_feature_sets(data.rows, feature_lists, pool), strict=True
        )
        for model in models
    ]
    metadata = {
        model.model_version: {
            "model_type": model.model_type,
            "feature_set": name,
            "n_inputs": len(model.inputs),
        }
        for name, model in fitted
    }
    metrics = data.grade([model for _, model in fitted], SPLITS)
    rows = [
        metadata[version] | {"split_name": split} | result.asDict()
        for (version, split), result in metrics.items()
    ]
    return create_local_dataframe(spark, rows, _ABLATION_COLUMNS)


def refit_report(
    data: TrainingData, settings: Sequence[Setting] = UNTUNED_SETTINGS
) -> DataFrame:
    """Fit each setting on the combined training and validation splits and evaluate it once on the test month."""
    row_counts = {"fit_rows": data.size("train", "val"), "test_rows": data.size("test")}
    rows = [{"model_type": setting.model_type, **row_counts} for setting in settings]
    try:
        models = data.fit(["train", "val"], settings)
    except UntrainableError as exc:
        log.warning("No model was refitted: %s", exc)
    else:
        metrics = data.grade(models, ["train", "test"])
        for row, model in zip(rows, models, strict=True):
            if train_metrics := metrics.get((model.model_version, "train")):
                row.update(auc_train=train_metrics.auc)
            if test_metrics := metrics.get((model.model_version, "test")):
                row.update(
                    auc_test=test_metrics.auc,
                    gini_test=test_metrics.gini,
                    ks_test=test_metrics.ks,
                )
    return create_local_dataframe(data.rows.sparkSession, rows, _REFIT_COLUMNS)
