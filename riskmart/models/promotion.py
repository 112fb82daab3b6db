"""Champion/challenger promotion and out-of-time backtesting of stored models."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskmart.functions.literals import literal
from riskmart.models.champions import Champions
from riskmart.models.model import CreditModel
from riskmart.models.scoring import explode_model_versions, score_by_version
from riskmart.months import filter_by_months, shift_months
from riskmart.operators.accuracy import compute_discrimination
from riskmart.operators.copies import mean, select_with_weight
from riskmart.operators.labels import LABEL_LAG
from riskmart.operators.training_set import get_holdout_rows
from riskmart.scratch import checkpoint
from riskmart.sources.local import create_local_dataframe

# Minimum test AUC gain over the champion, so that monthly noise doesn't trigger a promotion.
PROMOTION_MARGIN = 0.02

_DECISION_COLUMNS = {
    "run_date": "date",
    "challenger": "string",
    "challenger_test_auc": "double",
    "champion_before": "string",
    "champion_test_auc": "double",
    "promoted": "boolean",
}


@dataclass(frozen=True)
class PromotionDecision:
    """The result of a champion/challenger comparison. Both AUCs are measured on the run's test month."""

    run_date: date
    challenger: str
    challenger_test_auc: float | None
    champion_before: str | None
    champion_test_auc: float | None
    promoted: bool


def decisions_to_df(
    spark: SparkSession, decisions: Sequence[PromotionDecision]
) -> DataFrame:
    """Convert decisions to a DataFrame, adding the resulting champion version as ``champion_after``."""
    decisions_df = create_local_dataframe(
        spark, map(asdict, decisions), _DECISION_COLUMNS
    )
    return decisions_df.selectExpr(
        "*", "IF(promoted, challenger, champion_before) AS champion_after"
    )


def decide_promotion(
    challenger: CreditModel, champion: CreditModel | None, champion_auc: float | None
) -> PromotionDecision:
    """Promote the challenger if there is no champion or it improves test AUC by at least ``PROMOTION_MARGIN``.

    The champion is retained if its AUC is unavailable.
    """
    auc = challenger.results["auc_test"]
    promoted = champion is None or (
        champion_auc is not None and auc >= champion_auc + PROMOTION_MARGIN
    )
    champion_version = champion.model_version if champion else None
    return PromotionDecision(
        challenger.train_date,
        challenger.model_version,
        auc,
        champion_version,
        champion_auc,
        promoted,
    )


def _test_aucs(
    labelled: DataFrame, defenders: Mapping[date, CreditModel]
) -> dict[tuple[date, str], float | None]:
    """Compute the champion's AUC on each run's test set in a single pass, keyed by run date and model version."""
    models = {model.model_version: model for model in defenders.values()}
    cases = " ".join(
        f"WHEN {literal(day)} THEN {literal(model.model_version)}"
        for day, model in defenders.items()
    )
    test_df = get_holdout_rows(
        filter_by_months(labelled, shift_months(defenders, [-LABEL_LAG]))
    )
    versioned_df = test_df.selectExpr(
        "*", f"CASE run_date {cases} END AS model_version"
    )
    metrics_df = compute_discrimination(
        score_by_version(versioned_df, list(models.values())), ["run_date"]
    )
    aucs = dict(metrics_df.select("run_date", "auc").collect())
    return {
        (day, model.model_version): aucs.get(day) for day, model in defenders.items()
    }


def evaluate_challengers(
    labelled: DataFrame,
    challengers: Sequence[CreditModel],
    champions: Champions,
    *,
    carry_forward: bool = True,
) -> list[PromotionDecision]:
    """Compare each challenger, oldest first, with the champion as of the day before its run.

    With ``carry_forward``, a promoted model becomes the champion for later comparisons. Champion AUCs for all runs
    are computed in one pass, and are recomputed for the remaining runs only after a promotion.
    """
    challengers = sorted(challengers, key=lambda model: model.train_date)
    decisions, aucs = [], {}
    for index, challenger in enumerate(challengers):
        champion = champions.before(challenger.train_date)
        key = (challenger.train_date, champion and champion.model_version)
        if champion and key not in aucs:
            champions_by_run = {
                model.train_date: champions.before(model.train_date)
                for model in challengers[index:]
            }
            aucs = _test_aucs(labelled, champions_by_run)
        decisions.append(decide_promotion(challenger, champion, aucs.get(key)))
        if carry_forward and decisions[-1].promoted:
            champions = champions.promoting(challenger.train_date, challenger)
    return decisions


def backtest(labelled: DataFrame, models: Sequence[CreditModel]) -> DataFrame:
    """Evaluate each model on every labelled cohort that originated after its training period."""
    unseen_df = explode_model_versions(labelled, models).filter(
        f"snapshot_date > add_months(train_date, -{LABEL_LAG})"
    )
    by = ["model_version", "cohort_month"]
    scored_df = score_by_version(unseen_df, models).withColumnRenamed(
        "snapshot_date", "cohort_month"
    )
    scored_df = checkpoint(select_with_weight(scored_df, *by, "score", "label"))
    means_df = scored_df.groupBy(*by).agg(
        expr(mean(scored_df, "label")).alias("bad_rate"),
        expr(mean(scored_df, "score")).alias("mean_score"),
    )
    return (
        compute_discrimination(scored_df, by)
        .join(means_df, by)
        .select(*by, "n", "bad_rate", "mean_score", "auc", "ks")
    )
