"""Threshold-based predictions and classification metrics."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, lit

from claimsift.functions.basic import flag, divide_or_zero

DEFAULT_THRESHOLD = 0.5

# Avoids division by zero in the threshold-tuning F1 when precision and recall are both 0.
F1_EPSILON = 1e-6


def predict_at_default_threshold(score: Column) -> Column:
    """Return 1 if the score is strictly above the default threshold, otherwise 0."""
    return flag(score > DEFAULT_THRESHOLD)


def predict_at_threshold(score: Column, threshold: float | None) -> Column:
    """Return 1 if the score is at or above a tuned threshold; always 0 if the threshold is None."""
    return flag(score >= lit(threshold))


def tuning_f1(precision: Column, recall: Column) -> Column:
    """Compute the F1 score used for threshold tuning."""
    return 2 * precision * recall / (precision + recall + F1_EPSILON)


class ConfusionMatrix(NamedTuple):
    """Confusion matrix counts and metrics, with fraud as the positive class. 0/0 evaluates to 0."""

    tn: Column
    fp: Column
    fn: Column
    tp: Column

    @classmethod
    def counting(cls, label: Column, prediction: Column) -> ConfusionMatrix:
        """Build the matrix from aggregate counts of binary labels and predictions."""
        cells = ((0, 0), (0, 1), (1, 0), (1, 1))
        return cls(*(count_if((label == y) & (prediction == p)) for y, p in cells))

    @classmethod
    def from_columns(cls) -> ConfusionMatrix:
        """Build the matrix from existing ``tn``, ``fp``, ``fn`` and ``tp`` columns."""
        return cls(*map(col, cls._fields))

    def as_columns(self) -> list[Column]:
        return [cell.alias(name) for name, cell in self._asdict().items()]

    def of_other_class(self) -> ConfusionMatrix:
        """Return the matrix with non-fraud as the positive class."""
        return ConfusionMatrix(*reversed(self))

    @property
    def total(self) -> Column:
        return self.tn + self.fp + self.fn + self.tp

    @property
    def support(self) -> Column:
        return self.tp + self.fn

    @property
    def precision(self) -> Column:
        return divide_or_zero(self.tp, self.tp + self.fp)

    @property
    def recall(self) -> Column:
        return divide_or_zero(self.tp, self.support)

    @property
    def f1(self) -> Column:
        return divide_or_zero(2 * self.tp, 2 * self.tp + self.fp + self.fn)

    @property
    def accuracy(self) -> Column:
        return divide_or_zero(self.tp + self.tn, self.total)
