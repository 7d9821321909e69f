"""The common representation of all binary classifiers, whether previously registered or newly fitted."""

import dataclasses
import functools
import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import SparkSession

from churnmill.functions.sql_text import literal, number, quote
from churnmill.models.trees import (
    Comparison,
    Tree,
    leaf_values,
    iter_splits,
    tree_from_lists,
    tree_sql,
)
from churnmill.operators.scaling import Scale, scale_batch
from churnmill.sources import files

MODEL_FILE = "model.json"


@dataclass(frozen=True)
class Predictor:
    """A function that maps a batch to one number per row. Batch columns must be in ``signature`` order."""

    signature: Sequence[str]
    predict: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Classifier:
    """A model whose margin (log odds) is the sum of an intercept, weighted features and one leaf value per tree.

    ``signature`` lists the declared inputs. Missing values are imputed from ``fill_values`` and inputs are then
    standardized with ``scales``, where those are set. A row that still has a missing input cannot be scored.
    """

    signature: Sequence[str]
    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)
    trees: Sequence[Tree] = field(default_factory=list)
    fill_values: Mapping[str, float] = field(default_factory=dict)
    scales: Mapping[str, Scale] = field(default_factory=dict)

    @functools.cached_property
    def inputs(self) -> list[str]:
        """The sorted names of the features that the model actually uses."""
        return sorted(
            {
                *self.weights,
                *(split.feature for tree in self.trees for split in iter_splits(tree)),
            }
        )

    @functools.cached_property
    def n_terms(self) -> int:
        """The total number of weights and tree splits."""
        return len(self.weights) + sum(
            1 for tree in self.trees for _ in iter_splits(tree)
        )

    def prepared_sql(self, name: str) -> str:
        """Return the SQL expression for an input after imputation and scaling."""
        return (
            self.scales[name].sql(self._filled_sql(name))
            if self.scales
            else self._filled_sql(name)
        )

    def _filled_sql(self, name: str) -> str:
        return (
            f"coalesce({number(name)}, {literal(self.fill_values[name])})"
            if self.fill_values
            else quote(name)
        )

    def margin_sql(self) -> str:
        """Return the SQL expression for the margin, which is null for rows that cannot be scored."""
        input_exprs = {name: self.prepared_sql(name) for name in self.inputs}
        scales = defaultdict(Scale, self.scales)
        # Fold the scaling into the weights and intercept so that each input needs only one multiplication.
        coefs = {
            name: weight / (scales[name].std or math.inf)
            for name, weight in self.weights.items()
        }
        terms = [
            literal(
                float(
                    self.intercept
                    - sum(coef * scales[name].mean for name, coef in coefs.items())
                )
            )
        ]
        terms += [
            f"{literal(coef)} * {self._filled_sql(name)}"
            for name, coef in coefs.items()
        ]
        terms += [tree_sql(tree, input_exprs) for tree in self.trees]
        if not self.fill_values:
            # Tree comparisons mask missing values, so multiply by zero to propagate them to the sum.
            terms += [
                f"0D * {input_exprs[name]}"
                for name in input_exprs
                if name not in self.weights
            ]
        return f"nanvl({' + '.join(terms)}, NULL)"

    def predictor(self, signature: Sequence[str] | None = None) -> Predictor:
        """Return a black-box predictor of the class (1.0 or 0.0) over ``signature``, which defaults to ``inputs``."""
        columns = list(self.inputs if signature is None else signature)
        return Predictor(columns, BatchModel(self, columns).classes)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the signature, fill values, scales and parameters to one file. Never overwrites a saved model."""
        payload = {
            model_field.name: getattr(self, model_field.name)
            for model_field in dataclasses.fields(self)
        }
        files.create_text_atomically(
            spark, files.join(model_dir, MODEL_FILE), json.dumps(payload)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Classifier":
        """Load a saved model from ``model_dir``."""
        payload = json.loads(files.read_text(spark, files.join(model_dir, MODEL_FILE)))
        payload["trees"] = [tree_from_lists(tree) for tree in payload["trees"]]
        payload["scales"] = {
            name: Scale(*scale) for name, scale in payload["scales"].items()
        }
        return cls(**payload)


class BatchModel:
    """Evaluates a classifier on NumPy batches with the given ``columns``. NaN represents a missing value."""

    def __init__(self, model: Classifier, columns: Sequence[str]):
        self._trees = model.trees
        self._place = {name: index for index, name in enumerate(model.inputs)}
        self._selection = (
            slice(None)
            if list(columns) == model.inputs
            else list(map(columns.index, model.inputs))
        )
        self._fill_values = [
            model.fill_values[name] for name in model.inputs if model.fill_values
        ]
        self._scales = [model.scales[name] for name in model.inputs if model.scales]
        self._intercept = model.intercept
        self.weights = np.array([model.weights.get(name, 0.0) for name in model.inputs])

    def prepared(self, batch: np.ndarray) -> np.ndarray:
        """Select the model's inputs in order, then impute and scale them."""
        features = batch[:, self._selection]
        if self._fill_values:
            features = np.where(np.isnan(features), self._fill_values, features)
        return scale_batch(features, self._scales) if self._scales else features

    def comparison(self, features: np.ndarray) -> Comparison:
        """Return a memoized function that evaluates tree split conditions on a preprocessed batch."""

        @functools.lru_cache(maxsize=4096)
        def goes_right(feature: str, threshold: float) -> np.ndarray:
            return (features[:, self._place[feature]] > threshold).view(np.uint8)

        return goes_right

    def staged_margins(self, batch: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the margins before the first tree and after each tree."""
        features = self.prepared(batch)
        margins = self._intercept + features @ self.weights
        yield margins
        if self._trees:
            margins = np.where(np.isnan(features).any(axis=1), np.nan, margins)
            goes_right = self.comparison(features)
            for tree in self._trees:
                margins = margins + leaf_values(tree, goes_right)
                yield margins

    def margins(self, batch: np.ndarray) -> np.ndarray:
        """Return the margins of the full model."""
        return functools.reduce(lambda _, stage: stage, self.staged_margins(batch))

    def classes(self, batch: np.ndarray) -> np.ndarray:
        """Return 1.0 where the margin is positive, NaN where it is NaN, and 0.0 otherwise."""
        margins = self.margins(batch)
        return (margins > 0) + (margins - margins)
