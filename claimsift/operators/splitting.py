"""Stratified train/test splits and cross-validation folds with exact sizes.

Labels must be 0 or 1. Assignment is deterministic and depends only on the seed and row values.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    shiftleft,
    shiftrightunsigned,
    when,
)

from claimsift.functions.draws import SEED, random_bits
from claimsift.operators.ordering import number_rows
from claimsift.schema import LABEL

ROW_NO = "row_no"
TEST_SHARE = 0.3
N_FOLDS = 3


class ClassSizes(NamedTuple):
    """Row counts, indexed by label."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame, label_col: str = LABEL) -> ClassSizes:
        return cls(
            *df.agg(*(count_if(col(label_col) == value) for value in (0, 1))).first()
        )

    @property
    def minority(self) -> int:
        """The minority class label, or 1 on a tie."""
        return int(self.positives <= self.negatives)

    @property
    def positive_weight(self) -> float | None:
        """The positive class weight (negatives / positives); ``None`` if there are no positives."""
        return self.negatives / self.positives if self.positives else None

    @property
    def balancing_weights(self) -> tuple[float, float]:
        """The class weights for labels 0 and 1 that balance the two classes."""
        return 1.0, self.positive_weight or 1.0

    def weights(self, label_col: str = LABEL) -> Column:
        """Return the sample weight column: ``positive_weight`` for label 1, and 1 for label 0."""
        return when(col(label_col) == 1, lit(self.positive_weight)).otherwise(1.0)

    def for_training(self, test_fraction: float = TEST_SHARE) -> ClassSizes:
        """Return the training class sizes after holding out ``test_fraction`` of rows, rounded up.

        Rows are allocated by the largest remainder method, with ties going to the negative class.
        """
        total = sum(self)
        n_train = total - math.ceil(Fraction(str(test_fraction)) * total)
        positives = math.ceil(
            Fraction(n_train * self.positives, total or 1) - Fraction(1, 2)
        )
        return ClassSizes(n_train - positives, positives)


class Split(NamedTuple):
    """Rows with a unique ``row_no`` and a ``subset`` column, plus the training set's class sizes."""

    rows: DataFrame
    train_sizes: ClassSizes

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("subset") == "train").drop("subset")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("subset") == "test").drop("subset")


def stratified_split(
    df: DataFrame,
    label_col: str = LABEL,
    key_col: str = "claim_id",
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> Split:
    """Shuffle each class and split it into training and test sets.

    Duplicates of a claim are adjacent in the shuffled order, which prevents train/test leakage
    unless the split boundary falls between them.
    """
    shuffled = _add_stratified_row_numbers(
        df, label_col, key_col, random_bits(seed, "split", key_col), ROW_NO
    )
    sizes = ClassSizes.of(shuffled, label_col)
    train_sizes = sizes.for_training(test_fraction)
    cutoff = when(col(label_col) == 0, train_sizes.negatives).otherwise(
        sizes.negatives + train_sizes.positives
    )
    subset = when(col(ROW_NO) <= cutoff, "train").otherwise("test")
    return Split(shuffled.withColumn("subset", subset), train_sizes)


def stratified_folds(
    df: DataFrame,
    label_col: str = LABEL,
    key_col: str = "claim_id",
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a 0-based ``fold`` column. Fold sizes differ by at most one row, per class and overall."""
    shuffled = _add_stratified_row_numbers(
        df, label_col, key_col, random_bits(seed, "folds", key_col), "fold"
    )
    return shuffled.withColumn("fold", ((col("fold") - 1) % n_folds).cast("int"))


def _add_stratified_row_numbers(
    df: DataFrame, label_col: str, key_col: str, random_key: Column, output_col: str
) -> DataFrame:
    """Add row numbers ordered by label (negatives first), then by ``random_key``."""
    # Pack the label above the random bits so that one bigint resolves nearly all sort comparisons.
    sort_key = shiftleft(col(label_col).cast("bigint"), 62) + shiftrightunsigned(
        random_key, 2
    )
    order_by = [
        "_place",
        key_col,
        *(column for column in df.columns if column != key_col),
    ]
    return number_rows(df.withColumn("_place", sort_key), order_by, output_col).drop(
        "_place"
    )
