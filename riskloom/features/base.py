"""Base classes for feature stages: parameter handling and persistence in Spark ML's format."""

import time
from importlib import import_module

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.features.category_table import CategoryTable
from riskloom.functions.columns import nan_to_null, require_columns
from riskloom.sources.storage import StoragePath

_METADATA_FILE = "metadata/part-00000"


def param(name: str, doc: str) -> Param:
    """Declare a stage parameter. Its value must be JSON-serializable."""
    return Param(Params._dummy(), name, doc)


class Stage(HasInputCols, MLReadable, MLWritable):
    """A pipeline stage whose entire state is its parameters and an optional ``table``."""

    table: CategoryTable | None = None

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader()


class FeatureEstimator(Stage, Estimator):
    """Fits summary statistics or a category table by aggregation. NaN is treated as null."""

    def _fit(self, dataset: DataFrame) -> Model:
        require_columns(dataset, self.getInputCols() or (), type(self).__name__)
        return self._learn(nan_to_null(dataset))

    def _learn(self, df: DataFrame) -> Model:
        raise NotImplementedError


class FeatureModel(Stage, Model):
    """Applies fitted state row by row. Supports both batch and streaming DataFrames."""

    def __init__(self, table: CategoryTable | None = None, **params):
        super().__init__(**params)
        self.table = table

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.getInputCols(), type(self).__name__)
        return self._apply(nan_to_null(dataset, self.getInputCols()))

    def _apply(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError


class _StageWriter(MLWriter):
    """Writes the metadata file directly, avoiding the Spark job that the default writer runs."""

    def __init__(self, stage: Stage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        stage = self._stage
        metadata = {
            "class": f"{type(stage).__module__}.{type(stage).__name__}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": self.sparkSession.version,
            "uid": stage.uid,
            "paramMap": {
                key.name: value for key, value in stage.extractParamMap().items()
            },
            "defaultParamMap": {},
        }
        if stage.table is not None:
            stage.table.rows.write.parquet(f"{path}/data")
            metadata["dataSchema"] = stage.table.rows.schema.jsonValue()
        StoragePath(self.sparkSession, f"{path}/{_METADATA_FILE}").write_json(metadata)


class _StageReader(MLReader):
    def load(self, path: str) -> Stage:
        metadata = StoragePath(
            self.sparkSession, f"{path}/{_METADATA_FILE}"
        ).read_json()
        module, _, class_name = metadata["class"].rpartition(".")
        stage = getattr(import_module(module), class_name)(**metadata["paramMap"])
        if "dataSchema" in metadata:
            reader = self.sparkSession.read.schema(
                StructType.fromJson(metadata["dataSchema"])
            )
            stage.table = CategoryTable(reader.parquet(f"{path}/data"))
        return stage._resetUid(metadata["uid"])
