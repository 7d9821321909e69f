"""Constant, mean and mode imputation of missing values (null or NaN)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmill.functions.sql_text import Scalar, literal, null_if_missing
from churnmill.operators.frames import get_fields, with_expressions
from churnmill.operators.moments import collect_moments
from churnmill.operators.profiling import value_counts
from churnmill.operators.stages import ColumnEstimator, FittedStage, stage_param


class Filler(FittedStage):
    """Replaces missing values with a fixed value per column. A fill value of None converts them to null."""

    fillValues = stage_param("fillValues", "the value that fills each column's gaps")

    def __init__(self, values: Mapping[str, Scalar] | None = None):
        super().__init__(fillValues=dict(values or {}))

    @classmethod
    def constant(cls, columns: Sequence[str], value: Scalar = "") -> "Filler":
        """Create a filler that uses the same fill value for all given columns."""
        return cls(dict.fromkeys(columns, value))

    @property
    def values(self) -> dict[str, Scalar]:
        """The fill value for each column."""
        return self.getOrDefault(self.fillValues)

    def fill(self, df: DataFrame, count_as: str | None = None) -> DataFrame:
        """Fill missing values, optionally adding the number imputed per row as column ``count_as``."""
        expressions, imputed_flags = {}, ["0"]
        for field, value in zip(
            get_fields(df, self.values), self.values.values(), strict=True
        ):
            expressions[field.name] = (
                f"coalesce({null_if_missing(field)}, {literal(value)})"
            )
            if value is not None:
                imputed_flags.append(f"int({null_if_missing(field)} IS NULL)")
        if count_as:
            expressions[count_as] = " + ".join(imputed_flags)
        return with_expressions(df, expressions)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fill(dataset)


class MeanImputer(ColumnEstimator):
    """Learns the means of numeric columns. Integer columns are output as doubles to avoid truncating the mean."""

    def _fit(self, dataset: DataFrame) -> Filler:
        return Filler(
            {
                name: stats.mean_value
                for name, stats in collect_moments(dataset, self.getInputCols()).items()
            }
        )


class ModeImputer(ColumnEstimator):
    """Learns each column's most frequent value, breaking ties by the smallest value.

    Values are counted with a shuffle because Spark's ``mode`` would hold all of a column's distinct values in one task.
    """

    def _fit(self, dataset: DataFrame) -> Filler:
        columns = self.getInputCols()
        modes_df = (
            value_counts(dataset, columns)
            .filter("text IS NOT NULL OR number IS NOT NULL")
            .groupBy("position")
            .agg(F.expr("min(struct(-n, text, number))").alias("top"))
        )
        modes = {
            columns[position]: top.number if top.text is None else top.text
            for position, top in modes_df.collect()
        }
        return Filler({name: modes.get(name) for name in columns})
