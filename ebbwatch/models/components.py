"""Principal component analysis (PCA)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.arithmetic import linear_combination
from ebbwatch.models.blocks import to_numpy_blocks, tree_sum
from ebbwatch.sources.tables import create_local_table

COMPONENT_COLUMNS = ("pc1", "pc2")


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model. Each component is a unit vector whose largest-magnitude loading is positive."""

    features: Sequence[str]
    means: np.ndarray
    loadings: np.ndarray
    variance_shares: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], k: int = 2
    ) -> "PrincipalComponents":
        """Fit the top `k` components. Features must be non-null, and are centred but not scaled."""
        n_features = len(features)
        blocks = to_numpy_blocks(df, features).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            block_totals = blocks.map(
                lambda block: np.append(block.sum(axis=1), block.shape[1])
            )
            *sums, n_rows = tree_sum(block_totals, np.zeros(n_features + 1))
            means = np.array(sums) / n_rows
            centred = blocks.map(lambda block: block - means[:, None])
            scatter = tree_sum(
                centred.map(lambda block: block @ block.T),
                np.zeros((n_features, n_features)),
            )
        finally:
            blocks.unpersist()
        eigenvalues, eigenvectors = np.linalg.eigh(scatter)
        loadings = eigenvectors.T[::-1][:k]
        largest = np.take_along_axis(
            loadings, np.abs(loadings).argmax(axis=1)[:, None], axis=1
        )
        return cls(
            features,
            means,
            loadings * np.sign(largest),
            eigenvalues[::-1][:k] / (eigenvalues.sum() or 1.0),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and feature, with components numbered from 1."""
        rows = [
            (component, feature, loading, variance_share)
            for component, (loadings, variance_share) in enumerate(
                zip(self.loadings, self.variance_shares), 1
            )
            for feature, loading in zip(self.features, loadings)
        ]
        schema = "component int, feature string, loading double, variance_share double"
        return create_local_table(spark, rows, schema)

    def project(self, df: DataFrame) -> DataFrame:
        """Project each row onto the components, adding columns `pc1`, `pc2` and so on."""
        component_columns = {
            f"pc{component}": linear_combination(
                dict(zip(self.features, loadings)), -loadings @ self.means
            )
            for component, loadings in enumerate(self.loadings, 1)
        }
        return df.withColumns(component_columns)
