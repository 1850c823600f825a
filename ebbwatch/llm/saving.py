"""Save and load trained corpus models so later document batches are scored by the same model."""

import json
from dataclasses import fields
from typing import TypeVar

import numpy as np

from ebbwatch.sources.store import ResultStore
from ebbwatch.sources.tables import create_local_table

Model = TypeVar("Model")


def save_model(store: ResultStore, name: str, model: object) -> None:
    """Write a quality, toxicity, PII or secret detection model as a new version of a single-row table."""
    state = json.dumps(vars(model), default=np.ndarray.tolist)
    store.write(
        name,
        create_local_table(
            store.spark, [(type(model).__name__, state)], "kind string, state string"
        ),
    )


def load_model(store: ResultStore, name: str, model_class: type[Model]) -> Model:
    """Load the latest saved version of a model. Its scores are identical to the original's.

    Tree models are stored as executable SQL, so only load from trusted locations.
    """
    row = store.read(name).first()
    if row.kind != model_class.__name__:
        raise ValueError(
            f"{name!r} under {store.root} is a {row.kind}, not a {model_class.__name__}"
        )
    state = json.loads(row.state)
    arrays = {
        field.name: np.array(state[field.name])
        for field in fields(model_class)
        if field.type is np.ndarray
    }
    return model_class(**state | arrays)
