"""Standardize columns to zero mean and unit population variance."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from churnmill.functions.sql_text import literal, quote
from churnmill.operators.frames import get_fields, with_expressions
from churnmill.operators.moments import Moments, collect_moments
from churnmill.operators.stages import ColumnEstimator, FittedStage, stage_param


class Scale(NamedTuple):
    """A column's mean and standard deviation. The defaults leave values unchanged."""

    mean: float = 0.0
    std: float = 1.0

    @classmethod
    def after_filling(cls, moments: Moments) -> "Scale":
        """Return the scaling parameters of a column after mean imputation."""
        return cls(moments.mean_value or 0.0, moments.filled_std)

    def sql(self, expr: str) -> str:
        """Return SQL that standardizes ``expr``. Constant columns become 0, and missing values stay missing."""
        if not self.std:
            return f"abs({expr} * 0D)"
        return f"(({expr} - {literal(self.mean)}) / {literal(self.std)})"


def scale_batch(batch: np.ndarray, scales: Sequence[Scale]) -> np.ndarray:
    """Standardize a matrix with one column per scale. This is the NumPy equivalent of ``Scale.sql``."""
    return (batch - [scale.mean for scale in scales]) / [
        scale.std or np.inf for scale in scales
    ]


class Scaler(FittedStage):
    """Replaces columns with their standardized values, using fixed means and standard deviations."""

    columnScales = stage_param("columnScales", "each column's mean and deviation")

    def __init__(self, scales: Mapping[str, Scale] | None = None):
        super().__init__(
            columnScales={name: list(scale) for name, scale in (scales or {}).items()}
        )

    @property
    def scales(self) -> dict[str, Scale]:
        """The scaling parameters, keyed by column name."""
        return {
            name: Scale(*scale)
            for name, scale in self.getOrDefault(self.columnScales).items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        get_fields(dataset, self.scales)
        return with_expressions(
            dataset,
            {name: scale.sql(quote(name)) for name, scale in self.scales.items()},
        )


class Standardizer(ColumnEstimator):
    """Fits each column's mean and population standard deviation. MLlib uses the sample standard deviation."""

    def _fit(self, dataset: DataFrame) -> Scaler:
        moments = collect_moments(dataset, self.getInputCols())
        return Scaler(
            {
                name: Scale(stats.mean_value or 0.0, stats.std_value or 0.0)
                for name, stats in moments.items()
            }
        )
