"""Library-independent representation of a fitted model.

Logistic and boosted models share this representation. A model is stored as a table row and scored as a Spark
expression, so saved models remain readable across library upgrades.
"""

from collections import defaultdict
from dataclasses import dataclass, field, fields, replace
from datetime import date

from pyspark.sql import DataFrame, Row

LOGISTIC, BOOSTED = "logistic", "boosted"


@dataclass(frozen=True)
class ModelInput:
    """An input feature and its preprocessing statistics.

    Flags have no caps or scaling. Only logistic models have coefficients.
    """

    feature: str
    is_numeric: bool
    cap_low: float | None
    cap_high: float | None
    fill_value: float | None
    center: float | None
    spread: float | None
    coefficient: float | None = None


@dataclass(frozen=True)
class TreeNode:
    """A decision tree node: either a split or a leaf with a log-odds value.

    Values below ``threshold`` go to the left child. Node 0 is the root. ``cover`` is the total weight of the
    training rows that reached the node.
    """

    tree_no: int
    node_no: int
    cover: float
    feature: str | None = None
    threshold: float | None = None
    left_no: int | None = None
    right_no: int | None = None
    leaf_value: float | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


Tree = dict[int, TreeNode]


@dataclass(frozen=True)
class Candidate:
    """A model type's best hyperparameters in a run, with the validation AUC and the test AUC after refitting."""

    model_type: str
    hp_params: str
    auc_val: float
    auc_test: float


@dataclass(frozen=True)
class CreditModel:
    """A fitted model: preprocessing statistics, coefficients or trees, and training metadata."""

    model_version: str
    model_type: str
    intercept: float
    inputs: tuple[ModelInput, ...]
    nodes: tuple[TreeNode, ...] = ()
    train_date: date | None = None
    hp_params: str = "{}"
    results: dict[str, float] = field(default_factory=dict)
    selection: dict[str, float] = field(default_factory=dict)
    selection_margin: float | None = None
    candidates: tuple[Candidate, ...] = ()
    training_data: dict[str, float] = field(default_factory=dict)
    bad_rates: dict[str, float] = field(default_factory=dict)
    library_versions: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_row(cls, row: Row) -> "CreditModel":
        """Deserialise a model from a model bank row."""
        record = row.asDict(recursive=True)
        record["inputs"] = tuple(ModelInput(**item) for item in record["inputs"])
        record["nodes"] = tuple(TreeNode(**item) for item in record["nodes"])
        record["candidates"] = tuple(
            Candidate(**item) for item in record.get("candidates") or ()
        )
        return cls(
            **{
                f.name: record[f.name]
                for f in fields(cls)
                if record.get(f.name) is not None
            }
        )

    @property
    def features(self) -> list[str]:
        return [item.feature for item in self.inputs]

    @property
    def trees(self) -> list[Tree]:
        """The trees in boosting order, each as a mapping from node number to node."""
        trees = defaultdict(dict)
        for node in self.nodes:
            trees[node.tree_no][node.node_no] = node
        return [trees[tree_no] for tree_no in sorted(trees)]

    def first_trees(self, num_trees: int) -> "CreditModel":
        """Return a copy of the model truncated to the first ``num_trees`` boosting rounds."""
        return replace(
            self, nodes=tuple(node for node in self.nodes if node.tree_no < num_trees)
        )


def load_models(model_bank_df: DataFrame) -> list[CreditModel]:
    """Collect the models in a model bank, oldest first. The table grows by one row of a few KB per training run."""
    return sorted(
        map(CreditModel.from_row, model_bank_df.collect()),
        key=lambda model: model.train_date,
    )


def version_for(run_date: date) -> str:
    """Return the version name of the model trained on ``run_date``."""
    return f"credit_model_{run_date:%Y_%m_%d}"
