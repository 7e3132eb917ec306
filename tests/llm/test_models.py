import numpy as np

from tallyhouse.llm.boosting import BoostedTrees
from tallyhouse.llm.calibration import Calibration
from tallyhouse.llm.dictionaries import Dictionaries
from tallyhouse.llm.models import load_model, save_model
from tallyhouse.llm.pii import PiiModel
from tallyhouse.llm.secret_scan import SecretModel
from tallyhouse.llm.toxicity import ToxicityModel


def test_model_save_and_load_round_trip(spark, tmp_path):
    features = np.random.default_rng(1).random((200, 3))
    calibration = Calibration(1 / 3, -2.0, 0.1)
    trees = BoostedTrees.fit(features, (features[:, 1] > 0.5).astype(float), trees=3)
    toxicity_model = ToxicityModel(Dictionaries(b"\xff|a", b""), 1000, 1, calibration)
    for index, model in enumerate(
        [SecretModel((0.1,)), toxicity_model, PiiModel(trees, calibration, ())]
    ):
        save_model(spark, model, path := str(tmp_path / f"{index}.json"))
        assert (loaded := load_model(spark, path)) == model
    assert loaded.trees.sql("x") == trees.sql("x")
