"""Storage for fitted models and their holdout reports."""

from typing import Any
from uuid import uuid4

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import SparkSession

from wagenpark.storage.files import CommitLog
from wagenpark.storage.table import Table


class ModelStore:
    """A folder of model versions. A new version becomes current only once it has been saved completely."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.report = Table(spark, f"{path}/report")
        self._path = path
        self._journal = CommitLog(spark, f"{path}/_journal")

    def save(self, model: MLWritable | None, **parameters: Any) -> None:
        """Save a new version: an optional MLlib model and any JSON-serializable parameters."""
        if model is not None:
            parameters["model"] = f"fits/{uuid4().hex}"
            model.save(f"{self._path}/{parameters['model']}")
        self._journal.add(parameters)

    def parameters(self) -> dict[str, Any]:
        """Return the parameters of the latest version."""
        version, parameters = self._journal.latest()
        if not version:
            raise FileNotFoundError(f"no model at {self._path}")
        return parameters

    def model[M: MLReadable](self, model_class: type[M]) -> M:
        """Load the MLlib model of the latest version."""
        return model_class.load(f"{self._path}/{self.parameters()['model']}")
