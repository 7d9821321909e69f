"""Load and apply a saved ``Classifier`` or ``TabularModel``."""

from pyspark.sql import DataFrame, SparkSession

from churnmill.models.classifier import MODEL_FILE, Classifier
from churnmill.models.tabular import SIGNATURE_FILE, TabularModel
from churnmill.operators.scoring import score
from churnmill.sources import files

Model = Classifier | TabularModel


def load_model(spark: SparkSession, model_dir: str) -> Model | None:
    """Load the model from ``model_dir``, or return None if it contains no fully saved model."""
    for model_cls, marker_file in (
        (Classifier, MODEL_FILE),
        (TabularModel, SIGNATURE_FILE),
    ):
        if files.exists(spark, files.join(model_dir, marker_file)):
            return model_cls.load(spark, model_dir)
    return None


def score_with(df: DataFrame, model: Model) -> DataFrame:
    """Score ``df``, adding the ``probability`` and ``predictions`` columns."""
    return score(df, model) if isinstance(model, Classifier) else model.score(df)
