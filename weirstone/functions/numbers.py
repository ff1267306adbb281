"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log1p, when


def is_finite(value: Column) -> Column:
    """Return true for finite numbers and false for null, NaN and positive or negative infinity."""
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability. Extreme values saturate at 0 or 1 rather than producing NaN."""
    return 1 / (1 + exp(-log_odds))


def log_loss(log_odds: Column, is_positive: Column) -> Column:
    """Return the negative log-likelihood of the true class. The result is finite for any finite log-odds."""
    negative_margin = when(is_positive, -log_odds).when(~is_positive, log_odds)
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))
