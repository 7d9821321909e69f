"""Cross-validation and backtesting: each row is scored by a model that was not trained on it."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmill.concurrency import parallel_map
from churnmill.functions.labels import is_correct
from churnmill.functions.sql_text import array, double_array
from churnmill.functions.times import format_year_month, month_number
from churnmill.models.classifier import BatchModel, Classifier
from churnmill.models.learners import DecisionTree, Logistic
from churnmill.models.logistic import fit_logistic
from churnmill.models.training_set import MAX_SETS, training_sets
from churnmill.operators.curves import roc_auc
from churnmill.operators.frames import collect_bounded
from churnmill.operators.matrices import map_matrix
from churnmill.operators.ordered import OrderedGroups
from churnmill.operators.scoring import with_scores
from churnmill.schema import KEY, LABEL, UPDATE_ORDER
from churnmill.sources.catalog import overwrite_folder
from churnmill.sources.scratch import ScratchSpace, checkpoint


def selected_model_margin(
    models: Mapping[int, Classifier], model_id_col: str
) -> Column:
    """Return each row's margin from the model selected by ``model_id_col``, or null if there is no such model."""
    feature_cols = sorted({name for model in models.values() for name in model.inputs})
    batch_models = {
        model_id: BatchModel(model, feature_cols) for model_id, model in models.items()
    }

    def compute_margins(batch: np.ndarray) -> np.ndarray:
        margins = np.full((len(batch), 1), np.nan)
        for model_id, model in batch_models.items():
            mask = batch[:, -1] == model_id
            margins[mask, 0] = model.margins(batch[mask, :-1])
        return margins

    return map_matrix(
        compute_margins, F.expr(double_array([*feature_cols, model_id_col]))
    )[0]


def out_of_fold_margins(
    df: DataFrame,
    feature_cols: Sequence[str],
    n_folds: int,
    tree: DecisionTree = DecisionTree(),
    logistic: Logistic = Logistic(),
    label_col: str = LABEL,
) -> DataFrame:
    """Add ``tree`` and ``logistic`` margin columns from models fitted on all folds except the row's ``fold``."""
    other_folds = F.expr(f"array_remove(sequence(0, {n_folds - 1}), fold)")
    with training_sets(df, feature_cols, label_col, other_folds) as datasets:
        tasks = [
            lambda: fit_logistic(datasets, logistic.penalty),
            *(lambda data=data: tree.fit(data) for data in datasets),
        ]
        linear_models, *tree_models = parallel_map(
            df.sparkSession, lambda task: task(), tasks
        )

    def fold_margin(models: Sequence[Classifier]) -> Column:
        return selected_model_margin(
            {data.number: model for data, model in zip(datasets, models, strict=True)},
            "fold",
        )

    return df.withColumns(
        {"tree": fold_margin(tree_models), "logistic": fold_margin(linear_models)}
    )


def monthly_backtest(
    df: DataFrame, feature_cols: Sequence[str], logistic: Logistic = Logistic()
) -> DataFrame:
    """Train on each customer's latest record known at the start of each month, and test on that month's records.

    ``df`` must be encoded, labelled and deduplicated. A record is current from the month after the later of its
    update and arrival times until a newer record supersedes it. Each record is therefore stored once with its
    validity interval, and the models for all months are fitted in the same passes.
    """
    dated_df = df.withColumns(
        {
            "month": month_number("updated_at"),
            "known_from": F.greatest(
                month_number("updated_at"), month_number("arrived_at")
            )
            + 1,
        }
    )
    months = sorted(
        month
        for (month,) in collect_bounded(
            dated_df.select("month").distinct(), MAX_SETS, "months"
        )
    )
    intervals_df = OrderedGroups.of(dated_df, [KEY], UPDATE_ORDER).least_after(
        dated_df, "known_from", "outdated_from"
    )
    # Write the rows out so that partitioning follows data size; caching the window output would follow the shuffle setting.
    intervals_df = overwrite_folder(
        intervals_df, ScratchSpace(df.sparkSession).path("spans")
    )
    is_current = (
        "tested >= known_from AND (outdated_from IS NULL OR tested < outdated_from)"
    )
    valid_months = F.expr(
        f"filter(CAST({array(map(str, months))} AS ARRAY<INT>), tested -> {is_current})"
    )
    with training_sets(intervals_df, feature_cols, LABEL, valid_months) as datasets:
        trainable = [data for data in datasets if data.has_both_classes]
        models = dict(
            zip(
                (data.number for data in trainable),
                fit_logistic(trainable, logistic.penalty),
                strict=True,
            )
        )

    test_df = dated_df.filter(F.col("month").isin(list(models)))
    margins_df = checkpoint(
        test_df.select(
            "month", LABEL, selected_model_margin(models, "month").alias("margin")
        )
    )
    scored_df = with_scores(margins_df, F.col("margin"))
    # At most MAX_SETS rows, so this is safe to broadcast.
    accuracy_df = scored_df.groupBy("month").agg(F.avg(is_correct()).alias("accuracy"))
    train_rows_by_month = F.create_map(
        *(F.lit(value) for data in trainable for value in (data.number, data.n_rows))
    )
    return (
        roc_auc(scored_df, ["month"])
        .join(F.broadcast(accuracy_df), "month")
        .select(
            format_year_month("month"),
            train_rows_by_month.cast("map<int,bigint>")[F.col("month")].alias(
                "train_rows"
            ),
            F.expr("positives + negatives AS test_rows"),
            F.col("positives").alias("test_churners"),
            "accuracy",
            "roc_auc",
        )
    )
