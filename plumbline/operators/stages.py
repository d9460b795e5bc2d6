"""Base classes that make imputers, scalers and regressors usable as `pyspark.ml` Pipeline stages.

A stage is a dataclass that operates on named columns, with no vector assembly. Fitted or not, it
holds only a few JSON-serializable values, so it is persisted as a single JSON file. A wrapped stage
from another library is saved alongside that file using its own writer.
"""

import json
from dataclasses import dataclass, fields

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)

from plumbline.sources import files

# Where `PipelineModel.load` looks for the class of each stage.
_METADATA_PATH = "metadata/part-00000"


class _Saved(MLReadable, MLWritable):
    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


@dataclass
class Stage(Estimator, _Saved):
    """Base class for estimators. Subclasses implement `_fit`."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


@dataclass
class FittedStage(Model, _Saved):
    """Base class for fitted models. Subclasses implement `_transform`."""

    def __post_init__(self) -> None:
        Model.__init__(self)


def _qualified_class_name(kind: type) -> str:
    return f"{kind.__module__}.{kind.__name__}"


class _Writer(MLWriter):
    def __init__(self, stage: _Saved):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        field_values = {
            field.name: getattr(self.stage, field.name) for field in fields(self.stage)
        }
        wrapped_fields = [
            name
            for name, value in field_values.items()
            if isinstance(value, MLWritable)
        ]
        for name in wrapped_fields:
            field_values.pop(name).save(f"{path}/{name}")
        metadata = {
            "class": _qualified_class_name(type(self.stage)),
            "fields": field_values,
            "wrapped": wrapped_fields,
        }
        files.write_text(
            self.sparkSession, f"{path}/{_METADATA_PATH}", json.dumps(metadata)
        )


class _Reader(MLReader):
    def __init__(self, kind: type[_Saved]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> _Saved:
        metadata = json.loads(
            files.read_text(self.sparkSession, f"{path}/{_METADATA_PATH}")
        )
        if metadata["class"] != _qualified_class_name(self.kind):
            raise TypeError(
                f"{path} holds a {metadata['class']}, not a {self.kind.__name__}"
            )
        wrapped_stages = {
            name: DefaultParamsReader.loadParamsInstance(
                f"{path}/{name}", self.sparkSession
            )
            for name in metadata.get("wrapped", ())
        }
        return self.kind(**metadata["fields"], **wrapped_stages)
