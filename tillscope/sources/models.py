"""Model persistence: a human-readable `model.json` stored alongside any larger artifacts.

Saving publishes a new edition of the model folder. Loading uses the latest edition; to pin a
model version, load its edition folder directly.
"""

import json
from abc import ABC, abstractmethod
from dataclasses import asdict
from typing import Any, ClassVar, Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tillscope.errors import ModelError
from tillscope.sources import editions, files
from tillscope.sources.outputs import Outputs, publish

MODEL_FILE = "model.json"

Parameters = dict[str, Any]


class StoredModel(ABC):
    """Base class for dataclass models that can be saved to and loaded from a folder."""

    kind: ClassVar[str]

    def parameters(self) -> Parameters:
        """Return the parameters to serialize to the model file."""
        return asdict(self)

    def write_parts(self, edition: Outputs) -> None:
        """Write any additional artifacts alongside the model file."""

    @classmethod
    @abstractmethod
    def restore(cls, params: Parameters, edition: Outputs) -> Self:
        """Reconstruct a model from its parameters and the artifacts in `edition`."""

    def save(self, spark: SparkSession, folder: str | None = None) -> Self:
        """Save the model, by default to a scratch folder, and return the reloaded model.

        Numbers are serialized at full precision, so the reloaded model gives identical results.
        """
        payload = {"kind": self.kind, "parameters": self.parameters()}
        with publish(spark, folder) as outputs:
            self.write_parts(outputs)
            path = files.join_path(outputs.folder, MODEL_FILE)
            files.write_text(
                spark, path, json.dumps(payload, indent=2, allow_nan=False)
            )
            return self.load(spark, outputs.folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model, raising ModelError if it is missing, unreadable or of the wrong kind."""
        edition_path = editions.current(spark, folder)
        path = files.join_path(edition_path, MODEL_FILE)
        if not files.exists(spark, path):
            raise ModelError(
                f"No {cls.kind} model in {folder}: {MODEL_FILE} is missing"
            )
        try:
            payload = json.loads(files.read_text(spark, path))
            if payload["kind"] != cls.kind:
                raise ModelError(
                    f"{folder} holds a {payload['kind']} model, not a {cls.kind} model"
                )
            return cls.restore(payload["parameters"], Outputs(spark, edition_path))
        except (
            KeyError,
            TypeError,
            ValueError,
            AnalysisException,
            Py4JJavaError,
        ) as error:
            message = f"The {cls.kind} model in {folder} cannot be read: {error!r}"
            raise ModelError(message) from error


def resolve_model_folder(model_dir: str | None, output_dir: str | None) -> str | None:
    """Return a training job's model folder: `model_dir` if set, else `model` under `output_dir`."""
    return model_dir or (output_dir and files.join_path(output_dir, "model"))
