"""Save and load fitted models, so that later jobs can reuse the same model without refitting.

Models are stored as plain JSON, so loading one cannot execute arbitrary code.
"""

import dataclasses
import json
from typing import Any

from pyspark.sql import SparkSession

from tallyhouse.llm.boosting import BoostedTrees, Split
from tallyhouse.llm.calibration import Calibration
from tallyhouse.llm.dictionaries import Dictionaries
from tallyhouse.llm.pii import PiiModel
from tallyhouse.llm.secret_scan import SecretModel
from tallyhouse.llm.toxicity import ToxicityModel
from tallyhouse.sources.files import write_bytes

Model = PiiModel | SecretModel | ToxicityModel

_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (*Model.__args__, BoostedTrees, Split, Calibration, Dictionaries)
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write ``model`` to a new file on any file system accessible to the session."""
    payload = json.dumps(_plain(model), default=lambda scalar: scalar.item())
    write_bytes(spark, path, payload.encode())


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by :func:`save_model`."""
    return _restored(json.loads(spark.read.text(path, wholetext=True).first()[0]))


def _plain(value: Any) -> Any:
    if isinstance(value, bytes):
        return {"bytes": value.hex()}
    if (type_name := type(value).__name__) in _MODEL_CLASSES:
        field_values = (
            vars(value).values() if dataclasses.is_dataclass(value) else value
        )
        return {type_name: list(map(_plain, field_values))}
    return list(map(_plain, value)) if isinstance(value, tuple) else value


def _restored(value: Any) -> Any:
    if isinstance(value, dict):
        [(type_name, payload)] = value.items()
        return (
            bytes.fromhex(payload)
            if type_name == "bytes"
            else _MODEL_CLASSES[type_name](*_restored(payload))
        )
    return tuple(map(_restored, value)) if isinstance(value, list) else value
