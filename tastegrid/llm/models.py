"""Save and load fitted classifiers so that the same model can score new corpora without labels or retraining.

Each model is one JSON file with arrays serialised in NumPy's format. Nothing is pickled, so loading executes no code.
"""

from __future__ import annotations

import base64
import io
import json
import zlib
from typing import get_origin, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from tastegrid.llm.kernels.semi_markov import SemiMarkovCrf
from tastegrid.llm.language import LanguageModel
from tastegrid.llm.quality import QualityModel
from tastegrid.sources import folders

Model = QualityModel | LanguageModel | SemiMarkovCrf


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Atomically write a model to a new file."""
    if folders.exists(spark, path):
        raise FileExistsError(f"{path} exists already.")
    folders.write_text(
        spark,
        path,
        json.dumps({"kind": type(model).__name__, "fields": _as_json(model)}),
    )


def load_model[M: Model](spark: SparkSession, path: str, model_class: type[M]) -> M:
    """Load a model written by :func:`save_model`. The saved type must match ``model_class``."""
    payload = json.loads(folders.read_text(spark, path))
    if payload["kind"] != model_class.__name__:
        raise ValueError(
            f"{path} holds a {payload['kind']}, not a {model_class.__name__}."
        )
    return _from_json(payload["fields"], model_class)


def _as_json(value: object) -> object:
    if isinstance(value, np.ndarray):
        np.save(buffer := io.BytesIO(), value, allow_pickle=False)
        return base64.b64encode(zlib.compress(buffer.getvalue())).decode()
    fields = get_type_hints(type(value))
    return (
        {name: _as_json(getattr(value, name)) for name in fields} if fields else value
    )


def _from_json(value: object, cls: type) -> object:
    if cls is np.ndarray:
        return np.load(
            io.BytesIO(zlib.decompress(base64.b64decode(value))), allow_pickle=False
        )
    if isinstance(value, dict):
        return cls(
            **{
                name: _from_json(value[name], field_type)
                for name, field_type in get_type_hints(cls).items()
            }
        )
    return (get_origin(cls) or cls)(value)
