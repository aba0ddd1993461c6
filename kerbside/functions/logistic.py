"""Logistic regression expressions that are numerically stable for very large margins."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log1p, when

from kerbside.functions.numeric import ColumnOrName, as_column


def sigmoid(margin: ColumnOrName) -> Column:
    """Convert a margin to a probability."""
    return 1.0 / (1.0 + exp(-as_column(margin)))


def log_loss(margin: ColumnOrName, is_positive: ColumnOrName) -> Column:
    """Return the negative log-likelihood of the true label.

    No clipping is applied: a positive row with margin -800 has a loss of 800.
    """
    margin = as_column(margin)
    wrong_class_margin = when(as_column(is_positive), -margin).otherwise(margin)
    return greatest(wrong_class_margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def one_vs_rest_label(value: ColumnOrName, class_value: Column | float) -> Column:
    """Return 1 if the value equals the class exactly, 0 if it does not, or null if it is null."""
    return (as_column(value) == class_value).cast("int")
