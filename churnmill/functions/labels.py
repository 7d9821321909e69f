"""Column expressions for label encoding and classification metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnmill.schema import LABEL, PREDICTION, PROBABILITY, RAW_LABEL

# Clip probabilities to this minimum so that log loss stays finite for a confident misclassification.
MIN_PROBABILITY = 1e-15


def encode_label(
    label_col: str = RAW_LABEL, positive: str = "Yes", negative: str = "No"
) -> Column:
    """Encode exact matches of ``positive`` as 1 and ``negative`` as 0. Any other value becomes null."""
    raw_label = F.col(label_col)
    return F.when(raw_label == positive, 1).when(raw_label == negative, 0)


def is_correct(label_col: str = LABEL, prediction_col: str = PREDICTION) -> Column:
    """Return 1 if the prediction equals the label, else 0. A null in either column counts as incorrect."""
    return F.when(F.col(label_col) == F.col(prediction_col), 1).otherwise(0)


def margin_to_probability(margin: Column) -> Column:
    """Convert a margin (log odds) to the probability of the positive class."""
    return 1.0 / (1.0 + F.exp(-margin))


def margin_to_class(margin: Column) -> Column:
    """Return 1.0 if the margin is positive, else 0.0."""
    return (margin > 0).cast("double")


def log_loss(label_col: str = LABEL, probability_col: str = PROBABILITY) -> Column:
    """Return the per-row log loss, or null if the probability is missing."""
    positive_prob = F.nanvl(probability_col, F.lit(None))
    true_class_prob = F.when(F.col(label_col) == 1, positive_prob).otherwise(
        1.0 - positive_prob
    )
    return F.when(
        positive_prob.isNotNull(),
        -F.log(F.greatest(true_class_prob, F.lit(MIN_PROBABILITY))),
    )


def confusion_counts(
    label_col: str = LABEL, prediction_col: str = PREDICTION
) -> list[Column]:
    """Return the confusion matrix aggregates ``tp``, ``fp``, ``fn`` and ``tn``, with 1 as the positive class."""
    actual = F.col(label_col) == 1
    predicted = F.col(prediction_col) == 1
    cells = {
        "tp": actual & predicted,
        "fp": ~actual & predicted,
        "fn": actual & ~predicted,
        "tn": ~actual & ~predicted,
    }
    return [F.count_if(cell).alias(name) for name, cell in cells.items()]


def confusion_scores(weighted: bool = True) -> dict[str, Column]:
    """Compute accuracy, precision, recall and F1 from the confusion counts.

    Per-class scores are 0 when their denominator is 0. If ``weighted``, the scores of both classes are averaged,
    weighted by support; otherwise only the positive class is scored.
    """

    def build_metric(formula: str) -> Column:
        positive = f"coalesce({formula.format(hit='tp', false='fp', miss='fn')}, 0D)"
        negative = f"coalesce({formula.format(hit='tn', false='fn', miss='fp')}, 0D)"
        weighted_avg = f"try_divide((tp + fn) * {positive} + (tn + fp) * {negative}, tp + fp + fn + tn)"
        return F.expr(weighted_avg if weighted else positive)

    return {
        "accuracy": F.expr("try_divide(tp + tn, tp + fp + fn + tn)"),
        "precision_score": build_metric("try_divide({hit}, {hit} + {false})"),
        "recall_score": build_metric("try_divide({hit}, {hit} + {miss})"),
        "f1_score": build_metric("try_divide(2 * {hit}, 2 * {hit} + {false} + {miss})"),
    }
