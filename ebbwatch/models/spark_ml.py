"""Spark ML classifier wrapper with automatic encoding, derived features and optional scaling."""

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.vectors import feature_vector
from ebbwatch.operators.auto_encoding import AutoEncoder
from ebbwatch.operators.features import derived_features, for_distances
from ebbwatch.operators.scaling import Scaler
from ebbwatch.schema import ATTRIBUTES, LABEL, TEXT_ATTRIBUTES
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.store import ResultStore
from ebbwatch.sources.tables import create_local_table


class ChurnClassifier(Estimator):
    """A CrossValidator-compatible estimator that trains on raw customer records.

    A Spark ML Pipeline applies the same transformations for training and scoring, which would leak
    each row's label into its target encoding. This estimator uses leave-one-out encoding instead.
    Build parameter grids from the parameters of the wrapped classifier.
    """

    def __init__(self, classifier: Estimator, scale: bool = False) -> None:
        super().__init__()
        self.classifier, self.scale = classifier, scale

    def copy(self, extra: dict | None = None) -> "ChurnClassifier":
        """Return a copy with the extra parameters applied to the wrapped classifier."""
        return ChurnClassifier(self.classifier.copy(extra), self.scale)

    def _fit(self, dataset: DataFrame) -> "ChurnClassifierModel":
        encoder = AutoEncoder.fit(dataset, TEXT_ATTRIBUTES, {"target": ["surname"]})
        features_df = _with_features(encoder, dataset, trained_on=True)
        non_feature_columns = set(dataset.columns) - set(ATTRIBUTES)
        scaler = Scaler.fit(
            features_df, sorted(set(features_df.columns) - non_feature_columns)
        )
        vectors_df = materialize(_with_vector(scaler, features_df, self.scale))
        model = self.classifier.fit(vectors_df, {self.classifier.labelCol: LABEL})
        return ChurnClassifierModel(encoder, scaler, self.scale, model)


class ChurnClassifierModel(Model):
    """The fitted encoder, scaler and classifier. `transform` adds the classifier's output columns."""

    def __init__(
        self, encoder: AutoEncoder, scaler: Scaler, scale: bool, classifier: Model
    ) -> None:
        super().__init__()
        self.encoder = encoder
        self.scaler = scaler
        self.scale = scale
        self.classifier = classifier

    @classmethod
    def load(cls, store: ResultStore) -> "ChurnClassifierModel":
        """Load a saved model."""
        (classifier,) = PipelineModel.load(store.section("classifier").root).stages
        scale = store.read("settings").first().scale
        return cls(
            AutoEncoder.load(store),
            Scaler.from_table(store.read("scaler")),
            scale,
            classifier,
        )

    def save(self, store: ResultStore) -> None:
        """Save all fitted components. The store must not already contain a saved model."""
        PipelineModel([self.classifier]).save(store.section("classifier").root)
        self.encoder.save(store)
        store.write("scaler", self.scaler.to_table(store.spark))
        store.write(
            "settings",
            create_local_table(store.spark, [(self.scale,)], "scale boolean"),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df = _with_features(self.encoder, dataset, trained_on=False)
        return self.classifier.transform(
            _with_vector(self.scaler, features_df, self.scale)
        )


def churn_probability() -> Column:
    """Extract the churn class probability from a Spark ML probability vector."""
    return vector_to_array(F.col("probability"))[1]


def _with_features(
    encoder: AutoEncoder, customers_df: DataFrame, trained_on: bool
) -> DataFrame:
    return encoder.to_columns(customers_df, trained_on).withColumns(
        derived_features(F.col("surname"))
    )


def _with_vector(scaler: Scaler, df: DataFrame, scale: bool) -> DataFrame:
    prepared_df = for_distances(scaler, df) if scale else scaler.fill(df)
    return prepared_df.withColumn("features", feature_vector(sorted(scaler.stats)))
