"""Bases that let the library's fitted steps sit in a ``pyspark.ml.Pipeline`` and be saved with it."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLWriter,
)

from churnmill.sources import files


def stage_param(name: str, doc: str) -> Param:
    """Declare a parameter of a stage. Its value must be plain JSON data."""
    return Param(Params._dummy(), name, doc)


class ColumnEstimator(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Learns something about a list of columns."""

    def __init__(self, columns: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(columns))


class FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Applies what was learnt. All its state is in its parameters, which ``save`` and ``load`` carry."""

    def __init__(self, **state: object):
        super().__init__()
        self._set(**state)

    def write(self) -> MLWriter:
        """The writer behind ``save``."""
        return _ParamsWriter(self)


class _ParamsWriter(DefaultParamsWriter):
    """Writes MLlib's usual metadata file directly; its own writer starts a job and a Python worker for that line."""

    def saveImpl(self, path: str) -> None:
        metadata = self._get_metadata_to_save(self.instance, self.sparkSession)
        files.create_text_atomically(
            self.sparkSession, files.join(path, "metadata", "part-00000"), metadata
        )
