"""Decision boundaries of classifiers fitted on two principal components."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.models.components import COMPONENT_COLUMNS
from ebbwatch.models.decision_tree import DecisionTree
from ebbwatch.models.ensemble import LEAF
from ebbwatch.models.linear import LinearTrainer
from ebbwatch.operators.weighting import ClassWeights
from ebbwatch.schema import KEY, LABEL
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.tables import create_local_table


class Axis(NamedTuple):
    """Evenly spaced mesh points covering [min - 1, max + 1) along one coordinate."""

    start: float
    step: float
    indices: range

    @classmethod
    def spanning(cls, low: float, high: float, step: float) -> "Axis":
        """Build the axis for a coordinate with the given minimum and maximum."""
        padded_axis = cls(low - 1, step, range(math.ceil((high - low + 2) / step) + 1))
        return cls(
            low - 1,
            step,
            range(bisect_left(padded_axis.indices, high + 1, key=padded_axis.at)),
        )

    def at(self, index: int | Column) -> float | Column:
        """Return the coordinate of a mesh index."""
        return self.start + self.step * index

    def cut(self, threshold: float) -> tuple["Axis", "Axis"]:
        """Split the axis into the points at or below the threshold and those above it."""
        split_idx = bisect_right(self.indices, threshold, key=self.at)
        return self._replace(indices=self.indices[:split_idx]), self._replace(
            indices=self.indices[split_idx:]
        )


def linear_decision_regions(
    projected_df: DataFrame, weights: ClassWeights, step: float = 0.1
) -> DataFrame:
    """Return the classes predicted by logistic regression and a linear SVM at every mesh point."""
    train_df = materialize(projected_df.select(KEY, LABEL, *COMPONENT_COLUMNS))
    x_axis, y_axis = _build_mesh_axes(train_df, step)
    with LinearTrainer(train_df, COMPONENT_COLUMNS, weights) as trainer:
        models = {
            "logistic_class": trainer.logistic(),
            "svm_class": trainer.support_vector(),
        }
    height = len(y_axis.indices)
    return (
        train_df.sparkSession.range(len(x_axis.indices) * height)
        .selectExpr(f"int(id div {height}) as i", f"int(id % {height}) as j")
        .withColumns(
            dict(zip(COMPONENT_COLUMNS, (x_axis.at(F.col("i")), y_axis.at(F.col("j")))))
        )
        .withColumns(
            {name: (model.margin() > 0).cast("int") for name, model in models.items()}
        )
        .withColumnsRenamed(dict(zip(COMPONENT_COLUMNS, ("x", "y"))))
    )


def tree_decision_regions(projected_df: DataFrame, step: float = 100.0) -> DataFrame:
    """Return a decision tree's predictions on a mesh, with one row per rectangle of mesh points.

    The prediction is constant within each leaf's rectangle, so a few rows cover the whole mesh.
    With unscaled features, one row per point would produce tens of millions of redundant rows.
    """
    train_df = materialize(projected_df.select(KEY, LABEL, *COMPONENT_COLUMNS))
    nodes = DecisionTree.fit(train_df, COMPONENT_COLUMNS).nodes

    def iter_leaf_regions(
        node_idx: int, node_no: int, x_axis: Axis, y_axis: Axis
    ) -> Iterator[tuple]:
        node = nodes[node_idx]
        if node["feature"] != LEAF:
            segments = (x_axis, y_axis)[node["feature"]].cut(node["threshold"])
            for side, (child, segment) in enumerate(
                zip((node["left"], node["right"]), segments)
            ):
                child_axes = (
                    (segment, y_axis) if node["feature"] == 0 else (x_axis, segment)
                )
                yield from iter_leaf_regions(child, 2 * node_no + side, *child_axes)
        elif x_axis.indices and y_axis.indices:
            bounds = [
                (axis, axis.indices[end])
                for axis in (x_axis, y_axis)
                for end in (0, -1)
            ]
            yield (
                node_no,
                *[index for _, index in bounds],
                *[axis.at(index) for axis, index in bounds],
                len(x_axis.indices) * len(y_axis.indices),
                node["cover"],
                node["value"],
                int(node["value"] > 0.5),
            )

    return create_local_table(
        train_df.sparkSession,
        iter_leaf_regions(0, 1, *_build_mesh_axes(train_df, step)),
        "node_no int, i_first bigint, i_last bigint, j_first bigint, j_last bigint, "
        "x_first double, x_last double, y_first double, y_last double, "
        "n_points bigint, n_customers bigint, probability double, tree_class int",
    )


def _build_mesh_axes(df: DataFrame, step: float) -> list[Axis]:
    bounds = df.agg(
        *[F.struct(F.min(name), F.max(name)) for name in COMPONENT_COLUMNS]
    ).first()
    return [Axis.spanning(low, high, step) for low, high in bounds]
