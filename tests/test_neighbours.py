import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from ebbwatch.queries import modelling
from ebbwatch.schema import DISTANCE_SCALED_FEATURES, KEY
from tests.brute_force import features_by_sql, split_features_and_labels


def find_nearest_by_brute_force(points, queries, k):
    """Return the indices and distances of each query's k nearest points, breaking ties by lowest index."""
    indices, distances = [], []
    for query in queries:
        all_distances = np.sqrt(((points - query) ** 2).sum(axis=1))
        indices.append(np.argsort(all_distances, kind="stable")[:k])
        distances.append(all_distances[indices[-1]])
    return np.array(indices), np.array(distances)


def prepare_features_with_sql(data_dir):
    train_pdf = features_by_sql(data_dir, "bank_customers", own="1")
    scaled_cols = list(DISTANCE_SCALED_FEATURES)

    def preprocess(pdf):
        pdf = pdf.fillna(train_pdf.mean()).fillna(0)
        pdf[scaled_cols] = (
            (pdf - train_pdf.mean().round(2)) / train_pdf.std(ddof=0).round(2)
        )[scaled_cols]
        return split_features_and_labels(pdf)

    return preprocess(train_pdf), preprocess(
        features_by_sql(data_dir, "holdout_customers")
    )


def test_approximate_nearest_neighbour_search_has_high_recall(spark, medium_dir):
    (points, _), (queries, _) = prepare_features_with_sql(medium_dir)
    _, exact_distances = find_nearest_by_brute_force(points, queries, 11)
    neighbours = (
        modelling.approx_nearest_neighbours(spark, medium_dir)
        .orderBy(KEY, "neighbour_no")
        .toPandas()
    )
    assert not neighbours.duplicated([KEY, "neighbour_id"]).any()
    assert (
        neighbours.distance.to_numpy().reshape(-1, 11) <= exact_distances[:, -1:] + 1e-9
    ).mean() > 0.95
