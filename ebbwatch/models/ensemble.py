"""Loading, saving and scoring of tree ensembles stored as node tables."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.vectors import feature_array
from ebbwatch.models.blocks import as_matrix
from ebbwatch.schema import MODEL_FEATURES, TABLE_TYPES, to_ddl

# A model is sent to every task, so its size is checked on load. This limit is about 90 MB.
MAX_NODES = 2_000_000

LEAF = -1

# A tree is an array of nodes with the root at index 0. Values at or below the threshold go left.
# A leaf has its feature set to LEAF and both child indices pointing to itself.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i2"),
        ("threshold", "f8"),
        ("null_left", "?"),
        ("left", "i4"),
        ("right", "i4"),
        ("depth", "i2"),
        ("value", "f8"),
        ("cover", "i8"),
    ]
)


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive tree ensemble. A row's score is the sum of its leaf values."""

    features: Sequence[str]
    trees: Sequence[np.ndarray]

    @classmethod
    def from_table(
        cls, nodes_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
    ) -> "TreeEnsemble":
        """Load a node table, raising ValueError if it is too large or splits on an unknown feature."""
        nodes_pdf = nodes_df.limit(MAX_NODES + 1).toArrow().to_pandas()
        if len(nodes_pdf) > MAX_NODES:
            raise ValueError(f"the model has more than {MAX_NODES} nodes")
        if unknown := set(nodes_pdf.feature[~nodes_pdf.is_leaf]) - set(features):
            raise ValueError(f"the model tests unknown features: {sorted(unknown)}")

        trees = []
        for tree_id, rows in nodes_pdf.sort_values(["node_depth", "node_id"]).groupby(
            "tree_id"
        ):
            node_ids = rows.set_index("node_id").index
            tree = np.zeros(len(rows), NODE_DTYPE)
            tree["feature"] = [
                LEAF if is_leaf else features.index(name)
                for name, is_leaf in zip(rows.feature, rows.is_leaf)
            ]
            tree["left"] = node_ids.get_indexer(rows.left_id)
            tree["right"] = node_ids.get_indexer(rows.right_id)
            tree["threshold"], tree["null_left"] = rows.threshold, rows.null_left
            tree["depth"], tree["value"], tree["cover"] = (
                rows.node_depth,
                rows.leaf_value,
                rows.cover,
            )
            if min(tree["left"].min(), tree["right"].min()) < 0:
                raise ValueError(f"tree {tree_id} names a child that it does not have")
            trees.append(tree)
        return cls(features, trees)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, using the schema that `from_table` expects."""
        tree_sizes = [len(tree) for tree in self.trees]
        nodes = np.concatenate(self.trees)
        root_ids = np.repeat(np.cumsum([1, *tree_sizes[:-1]]), tree_sizes)
        columns = {
            "node_id": np.arange(1, len(nodes) + 1),
            "tree_id": np.repeat(np.arange(1, len(tree_sizes) + 1), tree_sizes),
            "node_depth": nodes["depth"],
            "is_leaf": nodes["feature"] == LEAF,
            "feature": np.array([*self.features, ""])[nodes["feature"]],
            "threshold": nodes["threshold"],
            "null_left": nodes["null_left"],
            "left_id": root_ids + nodes["left"],
            "right_id": root_ids + nodes["right"],
            "leaf_value": np.where(nodes["feature"] == LEAF, nodes["value"], 0.0),
            "cover": nodes["cover"],
        }
        table = pa.table(
            {name: np.ascontiguousarray(values) for name, values in columns.items()}
        )
        return spark.createDataFrame(table, to_ddl(TABLE_TYPES["saved_trees"]))

    def first(self, n_trees: int) -> "TreeEnsemble":
        """Return the ensemble truncated to its first `n_trees` trees."""
        return TreeEnsemble(self.features, self.trees[:n_trees])

    def averaged(self) -> "TreeEnsemble":
        """Return an ensemble that averages the leaf values instead of summing them."""
        trees = [tree.copy() for tree in self.trees]
        for tree in trees:
            tree["value"] /= len(trees)
        return TreeEnsemble(self.features, trees)

    def score(self) -> Column:
        """Return a column with the sum of each row's leaf values."""
        return score_ensembles([self])[0]


def score_ensembles(ensembles: Sequence[TreeEnsemble]) -> Column:
    """Return an array column with one score per ensemble. All must share features, which are sent only once.

    Tree traversal is vectorized over Arrow batches. As nested CASE expressions, even twenty trees
    generate too much code for the JVM to compile well, and take twice as long.
    """
    forests = [ensemble.trees for ensemble in ensembles]

    def score_batch(vectors: pa.Array) -> pa.Array:
        values = as_matrix(vectors).T
        # Stack two copies of the features, with nulls as +inf and -inf, so each split needs one comparison.
        filled_values = np.concatenate(
            [np.where(np.isnan(values), fill, values) for fill in (np.inf, -np.inf)]
        )
        scores = np.stack(
            [_sum_leaf_values(trees, filled_values) for trees in forests], axis=1
        )
        return pa.ListArray.from_arrays(
            np.arange(0, scores.size + 1, len(forests)), scores.ravel()
        )

    # Marked nondeterministic only so that a filter on the score does not evaluate it a second time.
    udf = F.arrow_udf(score_batch, "array<double>").asNondeterministic()
    return udf(feature_array(ensembles[0].features))


def _sum_leaf_values(
    trees: Sequence[np.ndarray], filled_values: np.ndarray
) -> np.ndarray:
    n_features = len(filled_values) // 2
    n_rows = filled_values.shape[1]
    flat_values = filled_values.ravel()
    row_idx = np.arange(n_rows)
    total = np.zeros(n_rows)
    for tree in trees:
        offsets = (
            np.maximum(tree["feature"], 0) + n_features * tree["null_left"]
        ) * n_rows
        threshold = tree["threshold"].copy()
        children = (
            np.stack([tree["left"], tree["right"]], axis=1).ravel().astype(np.intp)
        )
        node_idx = np.zeros(n_rows, np.intp)
        for _ in range(tree["depth"].max()):
            node_idx = children[
                2 * node_idx
                + (flat_values[offsets[node_idx] + row_idx] > threshold[node_idx])
            ]
        total += tree["value"].copy()[node_idx]
    return total
