import numpy as np
import pytest

from ebbwatch.llm.personal_data import PersonalDataDetector
from ebbwatch.llm.quality import QualityModel
from ebbwatch.llm.saving import load_model, save_model
from ebbwatch.llm.secret_scan import SecretScanner
from ebbwatch.llm.toxicity import ToxicityModel

MODELS = [
    QualityModel(np.array([0.0, 1 / 3, -5e-324]), np.float64(0.1)),
    ToxicityModel(np.array([0.0, 2 / 7]), np.array([-1.5, 0.3])),
    PersonalDataDetector(
        "if(candidate.features[0] <= 0.5, 0.1, 0.9)", {"address": 0.45}
    ),
    SecretScanner("0.5", ["dummy", "example"], 0.5),
]


@pytest.mark.parametrize("model", MODELS, ids=lambda model: type(model).__name__)
def test_save_and_load_round_trip_is_exact(store, model):
    save_model(store, "model", model)
    np.testing.assert_equal(vars(load_model(store, "model", type(model))), vars(model))


def test_load_rejects_mismatched_model_type(store):
    save_model(store, "model", MODELS[0])
    with pytest.raises(ValueError, match="is a QualityModel, not a ToxicityModel"):
        load_model(store, "model", ToxicityModel)
