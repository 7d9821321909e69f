"""Classifiers for a raw table with any target, combined with type-based preprocessing in a single pipeline."""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnmill.functions.sql_text import array, column_name, literal, quote
from churnmill.models.search import Budget, fit_within_budget
from churnmill.operators.assembly import assembly_stages
from churnmill.operators.frames import (
    cached,
    collect_bounded,
    get_fields,
    create_small_dataframe,
    repartition_by_size,
    with_expressions,
)
from churnmill.operators.imputation import Filler
from churnmill.operators.moments import collect_moments
from churnmill.operators.scaling import Scale, Scaler
from churnmill.operators.stages import ColumnEstimator, FittedStage, stage_param
from churnmill.schema import PREDICTION, PROBABILITY
from churnmill.sources import files

# The model stores every distinct categorical value. Exceeding this limit raises; hash high-cardinality columns instead.
MAX_CATEGORIES = 1_000_000

SIGNATURE_FILE = "signature.json"
PREDICTED = "predicted"
# The positive class label for string, integer and floating-point targets.
POSITIVE_CLASSES = ("Yes", "1", "1.0")

FAMILIES = {"logistic": LogisticRegression, "tree": DecisionTreeClassifier}

TRIAL_SCHEMA = "trial_id int, model_family string, params string, run_status string, val_f1_score double, is_best boolean"


@dataclass(frozen=True)
class Candidate:
    """A model family from ``FAMILIES`` and its MLlib hyperparameters."""

    family: str
    params: Mapping[str, float]

    def estimator(self) -> Estimator:
        """Build the unfitted classifier."""
        return FAMILIES[self.family](labelCol="_class", **self.params)


CANDIDATES = (
    Candidate("logistic", {"regParam": 0.001, "maxIter": 30}),
    Candidate("tree", {"maxDepth": 6, "seed": 0}),
    Candidate("tree", {"maxDepth": 3, "seed": 0}),
)


@dataclass(frozen=True)
class TabularModel:
    """A fitted ``pipeline`` that maps the raw columns in ``signature`` to a class label in ``predicted``."""

    signature: Sequence[str]
    pipeline: PipelineModel

    @property
    def inputs(self) -> list[str]:
        """The model's input column names, sorted."""
        return sorted(self.signature)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted class label as ``predicted``."""
        return self._answers(df).select("_row.*", PREDICTED)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability``, and ``predictions``: 1.0 if it exceeds 0.5, otherwise 0.0."""
        labels = self.pipeline.stages[-1].getLabels()
        positive_probs = [
            vector_to_array(PROBABILITY)[i]
            for i, name in enumerate(labels)
            if name in POSITIVE_CLASSES
        ]
        scored_df = self._answers(df).select(
            "_row.*", sum(positive_probs, F.lit(0.0)).alias("_chance")
        )
        output_columns = {
            PROBABILITY: F.col("_chance"),
            PREDICTION: F.expr("double(_chance > 0.5)"),
        }
        return scored_df.withColumns(output_columns).drop("_chance")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the pipeline to a new subdirectory, then the metadata file. Never overwrites a saved model."""
        metadata = {
            "signature": list(self.signature),
            "pipeline": f"pipeline-{uuid.uuid4().hex}",
        }
        self.pipeline.save(files.join(path, metadata["pipeline"]))
        files.create_text_atomically(
            spark, files.join(path, SIGNATURE_FILE), json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TabularModel":
        """Load a saved model from ``path``."""
        metadata = json.loads(files.read_text(spark, files.join(path, SIGNATURE_FILE)))
        return cls(
            metadata["signature"],
            PipelineModel.load(files.join(path, metadata["pipeline"])),
        )

    def _answers(self, df: DataFrame) -> DataFrame:
        """Apply the pipeline, preserving the original input in the ``_row`` struct."""
        input_columns = [
            column_name(field.name) for field in get_fields(df, self.signature)
        ]
        return self.pipeline.transform(
            df.select(*input_columns, F.struct("*").alias("_row"))
        )


@dataclass(frozen=True)
class TabularResult:
    """Model search results: one row per trial, plus the best model."""

    trials: DataFrame
    model: TabularModel
    winner: Candidate
    val_f1_score: float


class CategoryTokenizer(FittedStage):
    """Collects each row's non-null categorical values into ``_categories``, prefixed with their column index."""

    textColumns = stage_param("textColumns", "the columns whose values are listed")

    def __init__(self, columns: Sequence[str] = ()):
        super().__init__(textColumns=list(columns))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = enumerate(self.getOrDefault(self.textColumns))
        tokens = array(
            f"{literal(f'{index} ')} || string({quote(name)})"
            for index, name in columns
        )
        return with_expressions(dataset, {"_categories": f"array_compact({tokens})"})


class Preprocessor(ColumnEstimator):
    """Fits the stages that build the ``features`` vector. Rows with missing or unseen values are never dropped.

    Numeric columns are mean-imputed and standardized, and categorical columns are one-hot encoded as a sparse
    vector. Only the columns listed in ``hashed`` use feature hashing instead.
    """

    hashedColumns = stage_param("hashedColumns", "the text columns that are hashed")

    def __init__(self, columns: Sequence[str] = (), hashed: Sequence[str] = ()):
        super().__init__(columns)
        self._set(hashedColumns=list(hashed))

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        fields = get_fields(dataset, self.getInputCols())
        hashed = self.getOrDefault(self.hashedColumns)
        numeric = [
            field.name for field in fields if isinstance(field.dataType, NumericType)
        ]
        categorical = [
            field.name for field in fields if field.name not in (*numeric, *hashed)
        ]
        scales = {
            name: Scale.after_filling(moments)
            for name, moments in collect_moments(dataset, numeric).items()
        }
        stages = [
            Filler({name: scale.mean for name, scale in scales.items()}),
            Scaler(scales),
        ]
        inputs = numeric
        if categorical and (vocabulary := _vocabulary(dataset, categorical)):
            vectorizer = CountVectorizerModel.from_vocabulary(
                vocabulary, "_categories", "_indicators"
            )
            stages = [*stages, CategoryTokenizer(categorical), vectorizer]
            inputs = [*numeric, "_indicators"]
        return PipelineModel([*stages, *assembly_stages(inputs, hashed)])


def _vocabulary(df: DataFrame, columns: Sequence[str]) -> list[str]:
    tokens_df = (
        CategoryTokenizer(columns)
        .transform(df)
        .select(F.explode("_categories"))
        .distinct()
    )
    return sorted(
        token
        for (token,) in collect_bounded(
            tokens_df, MAX_CATEGORIES, "text values; name the columns to hash"
        )
    )


class _FitResult(NamedTuple):
    model: Transformer
    f1_score: float
    merit: float


def _evaluate_predictions(predictions_df: DataFrame, metric: str) -> float:
    return MulticlassClassificationEvaluator(
        labelCol="_class", metricName=metric
    ).evaluate(predictions_df)


def search_table(
    train_df: DataFrame,
    val_df: DataFrame,
    preprocessor: Preprocessor,
    target: str,
    candidates: Sequence[Candidate],
    budget: Budget,
    by_log_loss: bool = False,
) -> TabularResult:
    """Fit the preprocessor and candidates on ``train_df`` and select by highest weighted F1 on ``val_df``.

    Set ``by_log_loss`` to select by lowest log loss instead, when probabilities matter as well as class labels.
    """
    spark = train_df.sparkSession
    indexer = StringIndexer(
        inputCol=target, outputCol="_class", stringOrderType="alphabetAsc"
    )
    indexer_model, preprocessing = (
        Pipeline(stages=[indexer, preprocessor]).fit(train_df).stages
    )

    def featurize(df: DataFrame, handle_invalid: str) -> DataFrame:
        indexed_df = indexer_model.transform(
            df, {indexer_model.handleInvalid: handle_invalid}
        )
        return repartition_by_size(
            preprocessing.transform(indexed_df).select("features", "_class")
        )

    # Labels seen only in validation map to an extra index and count as errors for every candidate.
    with cached(featurize(train_df, "error")) as train_features, cached(
        featurize(val_df, "keep")
    ) as val_features:

        def fit_candidate(candidate: Candidate) -> _FitResult:
            model = candidate.estimator().fit(train_features)
            scored_df = model.transform(val_features)
            f1_score = _evaluate_predictions(scored_df, "f1")
            known_df = scored_df.filter(F.col("_class") < len(indexer_model.labels))
            return _FitResult(
                model,
                f1_score,
                (
                    -_evaluate_predictions(known_df, "logLoss")
                    if by_log_loss
                    else f1_score
                ),
            )

        trials = fit_within_budget(spark, candidates, fit_candidate, budget)

    best_trial = max(
        (trial for trial in trials if trial.result),
        key=lambda trial: trial.result.merit,
    )
    records = []
    for trial_id, trial in enumerate(trials, 1):
        trial_config = (
            trial_id,
            trial.candidate.family,
            json.dumps(trial.candidate.params),
        )
        records.append(
            (
                *trial_config,
                trial.status,
                trial.result and trial.result.f1_score,
                trial is best_trial,
            )
        )
    model, f1_score, _ = best_trial.result
    decoder = IndexToString(
        inputCol="prediction", outputCol=PREDICTED, labels=indexer_model.labels
    )
    best_model = TabularModel(
        preprocessor.getInputCols(),
        PipelineModel([*preprocessing.stages, model, decoder]),
    )
    return TabularResult(
        create_small_dataframe(spark, records, TRIAL_SCHEMA),
        best_model,
        best_trial.candidate,
        f1_score,
    )
