"""Feature encoding for raw records: one-hot indicators, a binary label and normalized column names."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmill.functions.labels import encode_label
from churnmill.functions.naming import clean_name
from churnmill.functions.sql_text import column_name, literal, quote
from churnmill.operators.frames import collect_bounded, get_fields
from churnmill.operators.profiling import stack_categories
from churnmill.operators.stages import ColumnEstimator, FittedStage, stage_param
from churnmill.schema import KEY, LABEL, RAW_LABEL, UPDATE_ORDER

# Each feature is a separate column. Use a ``Vocabulary`` or feature hashing for higher-cardinality columns.
MAX_FEATURES = 10_000

SPEC_SCHEMA = "feature string, feature_no bigint, feature_kind string, source_column string, category string"


class FeatureSpec(NamedTuple):
    """A feature definition: an indicator for ``categories``, or a copy of the source column if there are none."""

    feature: str
    source_column: str
    categories: Sequence[str] = ()

    @property
    def is_plain_copy(self) -> bool:
        """Whether the feature passes the source column through under the same name."""
        return not self.categories and self.feature == self.source_column

    @property
    def matches(self) -> str:
        """A SQL predicate that checks whether the source value is in ``categories``."""
        return f"string({quote(self.source_column)}) IN ({', '.join(map(literal, self.categories))})"

    @property
    def sql(self) -> str:
        """The SQL expression that computes the feature from a raw record. Null and unseen categories encode as 0."""
        return (
            f"IF({self.matches}, 1L, 0L)"
            if self.categories
            else quote(self.source_column)
        )


class FeatureEncoder(FittedStage):
    """Applies fixed feature specs so that new data is encoded exactly like the training data."""

    featureSpecs = stage_param(
        "featureSpecs", "feature name, source column and categories of each feature"
    )
    sourceColumns = stage_param(
        "sourceColumns", "raw columns that are replaced even if they give no feature"
    )

    def __init__(
        self, specs: Sequence[FeatureSpec] = (), source_columns: Sequence[str] = ()
    ):
        super().__init__(
            featureSpecs=[list(spec) for spec in specs],
            sourceColumns=list(source_columns),
        )

    @classmethod
    def from_table(cls, specs_df: DataFrame) -> "FeatureEncoder":
        """Build an encoder from a table with one row per feature."""
        rows = sorted(
            collect_bounded(specs_df, MAX_FEATURES, "features"),
            key=lambda row: row.feature_no,
        )
        return cls(
            [
                FeatureSpec(
                    row.feature,
                    row.source_column,
                    [row.category] if row.feature_kind == "indicator" else [],
                )
                for row in rows
            ]
        )

    @property
    def specs(self) -> list[FeatureSpec]:
        """The feature specs, in vector order."""
        return [FeatureSpec(*spec) for spec in self.getOrDefault(self.featureSpecs)]

    @property
    def features(self) -> list[str]:
        """The feature names, in vector order."""
        return [spec.feature for spec in self.specs]

    @property
    def numbers(self) -> list[str]:
        """The names of the numeric passthrough features."""
        return [spec.feature for spec in self.specs if not spec.categories]

    def by_source(self) -> dict[str, list[FeatureSpec]]:
        """Group the feature specs by source column."""
        groups = {name: [] for name in self.getOrDefault(self.sourceColumns)}
        for spec in self.specs:
            groups.setdefault(spec.source_column, []).append(spec)
        return groups

    def decode(self, source_column: str, unknown: str) -> Column:
        """Decode a source column's category from its indicators, returning ``unknown`` unless exactly one is set."""
        specs = self.by_source()[source_column]
        active_count = " + ".join(f"int({quote(spec.feature)} = 1)" for spec in specs)
        cases = " ".join(
            f"WHEN {quote(spec.feature)} = 1 THEN {literal(spec.categories[0])}"
            for spec in specs
        )
        return F.expr(
            f"IF({active_count} = 1, CASE {cases} END, {literal(unknown)})"
        ).alias(source_column)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Keep numeric columns in place and replace categorical columns with indicators appended at the end."""
        get_fields(dataset, self.by_source())
        specs_by_source = {
            source.lower(): specs for source, specs in self.by_source().items()
        }
        passthrough_cols, derived_specs = [], []
        for name in dataset.columns:
            specs = specs_by_source.get(name.lower(), [FeatureSpec(name, name)])
            passthrough_cols += [name for spec in specs if spec.is_plain_copy]
            derived_specs += [spec for spec in specs if not spec.is_plain_copy]
        names = _distinct_names(
            [*passthrough_cols, *(spec.feature for spec in derived_specs)]
        )
        return dataset.selectExpr(
            *map(quote, passthrough_cols), *(spec.sql for spec in derived_specs)
        ).toDF(*names)


class IndicatorLearner(ColumnEstimator):
    """Fits a one-hot encoder with indicators named ``<column>_<value>``, normalized and lowercased.

    Values that normalize to the same name, such as ``Fiber optic`` and ``Fiber Optic``, share an indicator.
    """

    def _fit(self, dataset: DataFrame) -> FeatureEncoder:
        columns = self.getInputCols()
        if not columns:
            return FeatureEncoder()
        distinct_df = (
            stack_categories(dataset, columns).filter("category IS NOT NULL").distinct()
        )
        categories = defaultdict(list)
        for source, category in sorted(
            collect_bounded(
                distinct_df, MAX_FEATURES, "categories to give a column each"
            )
        ):
            categories[clean_name(f"{source}_{category}").lower(), source].append(
                category
            )
        return FeatureEncoder(
            [
                FeatureSpec(*names, values)
                for names, values in sorted(categories.items())
            ],
            columns,
        )


def with_label(
    df: DataFrame, raw_label: str = RAW_LABEL, label: str = LABEL
) -> DataFrame:
    """Replace the Yes/No column with a 1/0 label in the same position. Other values become null."""
    return df.withColumn(raw_label, encode_label(raw_label)).withColumnRenamed(
        raw_label, label
    )


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return df.dropna(subset=[column_name(name) for name in columns or df.columns])


def model_inputs(features_df: DataFrame, label: str = LABEL) -> list[str]:
    """Return the sorted feature column names, excluding the key, label and provenance columns."""
    excluded = {name.lower() for name in (KEY, LABEL, label, *UPDATE_ORDER)}
    return sorted(name for name in features_df.columns if name.lower() not in excluded)


def with_clean_names(df: DataFrame) -> DataFrame:
    """Normalize all column names. Raise on case-insensitive collisions, which are ambiguous in Spark."""
    return df.toDF(*_distinct_names([clean_name(name) for name in df.columns]))


def active_indicators(indicators: Sequence[str]) -> Column:
    """Summarize a wide row as the sorted, ``|``-delimited names of the indicators set to 1."""
    concat_args = "".join(
        f", IF({quote(name)} = 1, {literal(name)}, NULL)" for name in sorted(indicators)
    )
    return F.expr(f"concat_ws('|'{concat_args})")


def _distinct_names(names: list[str]) -> list[str]:
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"column names collide: {', '.join(duplicates)}")
    return names
