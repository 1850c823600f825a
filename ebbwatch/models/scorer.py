"""The deployable model: a boosted ensemble and the surname target encoding it was trained with."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from ebbwatch.functions.arithmetic import sigmoid
from ebbwatch.functions.metrics import predict_above
from ebbwatch.models.boosting import BoostSettings, fit_boosted
from ebbwatch.models.ensemble import TreeEnsemble
from ebbwatch.operators.encoding import TargetEncoding
from ebbwatch.operators.features import FeatureBuilder
from ebbwatch.schema import DECISION_THRESHOLD, MODEL_FEATURES
from ebbwatch.sources.store import ResultStore
from ebbwatch.sources.tables import create_local_table


@dataclass(frozen=True)
class ChurnScorer:
    """Predicts churn probabilities from raw customer records."""

    builder: FeatureBuilder
    ensemble: TreeEnsemble

    @classmethod
    def train(
        cls, customers_df: DataFrame, settings: BoostSettings, compact: bool = False
    ) -> "ChurnScorer":
        """Fit the surname encoding and the trees on labelled customers. For `compact`, see `BinnedRows.of`."""
        return cls.train_several(customers_df, [settings], compact)[0]

    @classmethod
    def train_several(
        cls,
        customers_df: DataFrame,
        models: Sequence[BoostSettings],
        compact: bool = False,
    ) -> list["ChurnScorer"]:
        """Train one scorer per configuration, sharing the surname encoding and the training passes."""
        builder = FeatureBuilder.fit(customers_df, rounded=True)
        ensembles = fit_boosted(
            builder.training_rows(customers_df), MODEL_FEATURES, models, compact
        )
        return [cls(builder, ensemble) for ensemble in ensembles]

    @classmethod
    def from_nodes(cls, nodes_df: DataFrame, snapshot_df: DataFrame) -> "ChurnScorer":
        """Build a scorer from a node table, fitting the surname encoding on the matching labelled snapshot."""
        ensemble = TreeEnsemble.from_table(nodes_df)
        return cls(FeatureBuilder.fit(snapshot_df), ensemble)

    @staticmethod
    def is_saved_in(store: ResultStore) -> bool:
        """Return whether the store contains a fully saved scorer."""
        return "manifest" in store.names() and store.has("manifest")

    @classmethod
    def load(cls, store: ResultStore, version: int | None = None) -> "ChurnScorer":
        """Load a saved scorer, by default the latest version. The training data is not needed."""
        manifest = store.read("manifest", version).first()
        ensemble = TreeEnsemble.from_table(store.read("trees", manifest.trees))
        surname_encoding = TargetEncoding.from_counts(
            store.read("surnames", manifest.surnames), "surname"
        )
        return cls(FeatureBuilder(surname_encoding, manifest.rounded), ensemble)

    def save(self, store: ResultStore) -> int:
        """Save a new version and return its number.

        The manifest is written last, so an interrupted save never pairs mismatched artifacts.
        """
        trees_df = self.ensemble.to_table(store.spark)
        store.write_all({"trees": trees_df, "surnames": self.builder.surnames.table})
        manifest_row = (
            store.latest_version("trees"),
            store.latest_version("surnames"),
            self.builder.rounded,
        )
        schema = "trees int, surnames int, rounded boolean"
        store.write("manifest", create_local_table(store.spark, [manifest_row], schema))
        return store.latest_version("manifest")

    def score(self, df: DataFrame, trained_on: Column | bool = False) -> DataFrame:
        """Add the model features and the `probability` and `prediction` columns."""
        return (
            self.builder.build(df, trained_on)
            .withColumn("probability", sigmoid(self.ensemble.score()))
            .withColumn("prediction", predict_above("probability", DECISION_THRESHOLD))
        )
