"""Test that splits and folds have exact sizes and are independent of row order and partitioning."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from claimsift.operators.splitting import ClassSizes, stratified_folds, stratified_split
from claimsift.queries import preparation
from tests.helpers import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    make_df,
    session_settings,
)


def labelled(spark, negatives, positives):
    rows = [(f"c{i:04}", int(i < positives)) for i in range(negatives + positives)]
    return make_df(spark, rows, "claim_id string, is_fraud int")


@settings(database=None, derandomize=True)
@given(st.integers(0, 10**12), st.integers(1, 10**12))
def test_training_rows_are_allocated_by_largest_remainder(negatives, positives):
    total = negatives + positives
    n_train = total - (3 * total + 9) // 10
    (neg_quota, neg_remainder), (pos_quota, pos_remainder) = (
        divmod(n_train * size, total) for size in (negatives, positives)
    )
    extra = n_train - neg_quota - pos_quota
    expected = (
        (neg_quota + extra, pos_quota)
        if neg_remainder >= pos_remainder
        else (neg_quota, pos_quota + extra)
    )
    assert ClassSizes(negatives, positives).for_training() == expected


@pytest.mark.parametrize(
    "sizes, train",
    [((17, 6), (12, 4)), ((5, 5), (4, 3)), ((10, 0), (7, 0)), ((0, 0), (0, 0))],
)
def test_split_has_exact_class_sizes(spark, sizes, train):
    split = stratified_split(labelled(spark, *sizes))
    assert ClassSizes.of(split.train) == split.train_sizes == train
    assert ClassSizes.of(split.test) == (sizes[0] - train[0], sizes[1] - train[1])


def test_split_sizes_are_exact_with_mostly_duplicate_rows(spark, as_if_huge):
    duplicates_df = make_df(spark, [("same", 0)] * 80, "claim_id string, is_fraud int")
    assert ClassSizes.of(
        stratified_split(labelled(spark, 10, 10).union(duplicates_df)).test
    ) == (27, 3)


def test_split_and_fold_assignments_depend_only_on_seed(spark):
    df = labelled(spark, 300, 60)
    split_df = stratified_split(df).rows
    folds_df = stratified_folds(df)
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        reordered_df = df.orderBy(desc("claim_id"))
        assert_same_rows(stratified_split(reordered_df).rows, split_df)
        assert_same_rows(stratified_folds(reordered_df), folds_df)
    reseeded_test_df = stratified_split(df, seed=1).test
    assert not reseeded_test_df.join(
        split_df.filter("subset = 'train'"), "claim_id"
    ).isEmpty()


def test_audited_claims_split_is_not_biased_by_id_order(spark, medium_data):
    rows = sorted(preparation.stratified_split(spark, medium_data).collect())
    in_test = [row.subset == "test" for row in rows]
    assert sum(in_test) == math.ceil(0.3 * len(rows))
    assert sum(in_test[: len(rows) // 2]) / sum(in_test) == pytest.approx(0.5, abs=0.05)


def test_fold_sizes_differ_by_at_most_one_row(spark, awkward_data, either_scale):
    rows = preparation.stratified_folds(spark, awkward_data).collect()
    for verdicts in ([0], [1], [0, 1]):
        sizes = Counter(row.fold for row in rows if row.verdict in verdicts)
        assert sorted(sizes) == [0, 1, 2]
        assert max(sizes.values()) - min(sizes.values()) <= 1
