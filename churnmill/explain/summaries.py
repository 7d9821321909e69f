"""Attribution summaries: long-format tables, feature rankings and per-customer reason codes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmill.functions.sql_text import array, double_array, literal, quote
from churnmill.models.classifier import Classifier
from churnmill.operators.frames import posexplode_nonempty, with_expressions
from churnmill.operators.moments import collect_moments

# Values below these thresholds are floating-point noise.
NEGLIGIBLE_IMPORTANCE = 1e-12
NEGLIGIBLE_CONTRIBUTION = 1e-9


def stack_attributions(
    df: DataFrame, phi: Column, features: Sequence[str], *keep_cols: str | Column
) -> DataFrame:
    """Explode the attribution array ``phi`` into one row per input row and ``feature``."""
    long_df = df.select(*keep_cols, phi.alias("_all")).select(
        "*", posexplode_nonempty("_all", "feature", "phi")
    )
    return long_df.drop("_all").withColumn(
        "feature", F.expr(f"{array(map(literal, features))}[feature]")
    )


def rank_features(
    df: DataFrame,
    attributions: Mapping[str, Column],
    features: Sequence[str],
    name: str,
) -> DataFrame:
    """Rank the features for each attribution array, identifying the array in the output column ``name``.

    ``importance`` is the mean absolute attribution, and ``value_correlation`` is the correlation between the
    feature's value and its attribution.
    """
    n_features = len(features)
    arrays_df = df.select(
        F.expr(double_array(features)).alias("inputs"),
        F.concat(*attributions.values()).alias("all"),
    )
    stats_df = (
        arrays_df.select("inputs", posexplode_nonempty("all", "position", "phi"))
        .withColumn("value", F.expr(f"inputs[position % {n_features}]"))
        .groupBy("position")
        .agg(
            F.expr(
                f"IF(avg(abs(phi)) < {literal(NEGLIGIBLE_IMPORTANCE)}, 0D, avg(abs(phi))) AS importance"
            ),
            F.expr("min(value) < max(value) AND min(phi) < max(phi) AS varies"),
            F.expr(
                "try_divide(covar_pop(value, phi), stddev_pop(value) * stddev_pop(phi)) AS correlation"
            ),
        )
        .selectExpr(
            f"{array(map(literal, attributions))}[int(position DIV {n_features})] AS {quote(name)}",
            f"{array(map(literal, features))}[position % {n_features}] AS feature",
            "importance",
            "IF(varies AND importance > 0, greatest(-1D, least(1D, correlation)), NULL) AS value_correlation",
        )
    )
    rank_window = Window.partitionBy(name).orderBy(
        F.round("importance", 10).desc(), "feature"
    )
    return stats_df.withColumn("importance_rank", F.row_number().over(rank_window))


def reason_codes(
    df: DataFrame,
    key_col: str,
    model: Classifier,
    groups: Mapping[str, Sequence[str]],
    top_n: int = 3,
) -> DataFrame:
    """Return the ``top_n`` feature groups that most increase a linear model's margin for each positive prediction.

    A feature's contribution is its weight times the deviation of its value from the mean over all rows.
    """
    if model.trees:
        raise ValueError(
            "reason codes need a model of weights only; explain trees with exact_shapley"
        )
    input_exprs = {name: model.prepared_sql(name) for name in model.inputs}
    moments = collect_moments(with_expressions(df, input_exprs), model.inputs)

    def build_contribution_sql(features: Sequence[str]) -> str:
        terms = (
            f"{literal(model.weights[name])} * ({input_exprs[name]} - {literal(moments[name].mean_value)})"
            for name in features
            if name in model.weights
        )
        return " + ".join(terms) or "0D"

    source_cols = sorted(groups)
    candidates = array(
        f"struct(-({build_contribution_sql(groups[source_col])}) AS relief, {index} AS source)"
        for index, source_col in enumerate(source_cols)
    )
    return (
        df.filter(f"{model.margin_sql()} > 0")
        .selectExpr(
            key_col,
            f"posexplode_outer(slice(sort_array({candidates}), 1, {top_n})) AS (position, reason)",
        )
        .filter(f"-reason.relief > {literal(NEGLIGIBLE_CONTRIBUTION)}")
        .selectExpr(
            key_col,
            "position + 1 AS reason_rank",
            f"{array(map(literal, source_cols))}[reason.source] AS source_column",
            "-reason.relief AS contribution",
        )
    )
