"""Score rows with saved models using native Spark expressions, without joins, shuffles or Python UDFs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskmart.functions.literals import alias_expressions, literal, quoted
from riskmart.models.model import CreditModel, ModelInput, Tree
from riskmart.models.preprocessing import standardise, statistics_of

_UNUSED_INPUT = ModelInput("", False, None, None, 0.0, None, None)

# Whole-stage code generation would put all trees into one method, too large for the JVM to compile. A lambda
# anywhere in a projection makes Spark compile it separately from the stage, as many small methods.
_STAGE_BARRIER_ZERO = "aggregate(array(0D), 0D, (zero, _) -> zero)"


def _z_column_name(feature: str) -> str:
    return f"z_{feature}"


def _select_by_model(values: Sequence[float]) -> str:
    """Return SQL that looks up a value by ``model_no``, keeping the plan size independent of the model count."""
    return (
        literal(values[0])
        if len(set(values)) == 1
        else f"get({literal(values)}, model_no)"
    )


def _tree_to_sql(tree: Tree, node_no: int = 0) -> str:
    node = tree[node_no]
    if node.is_leaf:
        return literal(node.leaf_value)
    split_condition = (
        f"{quoted(_z_column_name(node.feature))} < {literal(node.threshold)}"
    )
    return f"IF({split_condition}, {_tree_to_sql(tree, node.left_no)}, {_tree_to_sql(tree, node.right_no)})"


def _chunked_sum(terms: Sequence[str]) -> str:
    """Return SQL that sums ``terms`` in parenthesised chunks to limit expression depth for large ensembles."""
    chunks = [terms[start : start + 100] for start in range(0, len(terms), 100)]
    return (
        " + ".join(f"({' + '.join(chunk)})" for chunk in chunks)
        if len(chunks) > 1
        else " + ".join(terms)
    )


def with_model_no(df: DataFrame, models: Sequence[CreditModel]) -> DataFrame:
    """Add ``model_no``, the index of the row's ``model_version`` in ``models``, or -1 if not found."""
    versions = literal([model.model_version for model in models])
    return df.selectExpr(
        "*", f"int(array_position({versions}, model_version)) - 1 AS model_no"
    )


def score_by_version(df: DataFrame, models: Sequence[CreditModel]) -> DataFrame:
    """Add ``margin`` (log-odds) and ``score`` (probability of default) using each row's ``model_version``.

    Both are null if the version is not in ``models``. Terms are always summed in the same order, so
    equal inputs give identical scores. ``df`` may be a streaming DataFrame.
    """
    if not models:
        return df.selectExpr("*", "double(NULL) AS margin", "double(NULL) AS score")
    inputs_by_model = [
        {item.feature: item for item in model.inputs} for model in models
    ]
    z_values = {}
    terms = [f"get({literal([model.intercept for model in models])}, model_no)"]
    for feature in dict.fromkeys(
        feature for model in models for feature in model.features
    ):
        feature_inputs = [
            model_inputs.get(feature, _UNUSED_INPUT) for model_inputs in inputs_by_model
        ]
        z_values[_z_column_name(feature)] = standardise(
            feature,
            *map(
                _select_by_model, zip(*map(statistics_of, feature_inputs), strict=True)
            ),
        )
        coefficients = [item.coefficient or 0.0 for item in feature_inputs]
        if any(coefficients):
            terms.append(
                f"{_select_by_model(coefficients)} * {quoted(_z_column_name(feature))}"
            )
    ensembles = {
        model_no: list(map(_tree_to_sql, model.trees))
        for model_no, model in enumerate(models)
        if model.nodes
    }
    if ensembles:
        cases = " ".join(
            f"WHEN {model_no} THEN {_chunked_sum(trees)}"
            for model_no, trees in ensembles.items()
        )
        terms.append(f"CASE model_no {cases} ELSE {_STAGE_BARRIER_ZERO} END")
    return (
        with_model_no(df, models)
        .selectExpr("*", *alias_expressions(z_values))
        .selectExpr(*map(quoted, df.columns), f"{_chunked_sum(terms)} AS margin")
        .selectExpr("*", "1 / (1 + exp(-margin)) AS score")
    )


def explode_model_versions(df: DataFrame, models: Sequence[CreditModel]) -> DataFrame:
    """Repeat each row once per model, adding the model's ``model_version`` and ``train_date``."""
    structs_sql = ", ".join(
        f"({literal(model.model_version)}, {literal(model.train_date)})"
        for model in models
    )
    array_sql = f"CAST(array({structs_sql}) AS array<struct<model_version: string, train_date: date>>)"
    return df.selectExpr("*", f"inline({array_sql})")


def score_with_model(df: DataFrame, model: CreditModel) -> DataFrame:
    """Score ``df`` with a single model, adding ``model_version``, ``margin`` and ``score``."""
    return score_by_version(
        df.selectExpr("*", f"{literal(model.model_version)} AS model_version"), [model]
    )


def score_with_all_models(df: DataFrame, models: Sequence[CreditModel]) -> DataFrame:
    """Score ``df`` with every model in a single pass, returning one row per input row and model."""
    return score_by_version(explode_model_versions(df, models), models)
