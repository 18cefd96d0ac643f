"""Tests for the skew-resistant join and ordering operators."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, least, lit, when

from claimsift.operators import history, skew
from claimsift.operators.features import billed_deviation, engineer_features
from claimsift.operators.history import USUAL_BILL, add_group_features
from claimsift.operators.ordering import number_rows, running_totals, top_per_group
from claimsift.operators.skew import HEAVY_KEY_SETTING, SALT, find_skewed_keys, lookup
from claimsift.queries import rules
from claimsift.sources.scratch import materialize
from claimsift.sources.tables import CLAIMS
from claimsift.streaming import history as streamed
from tests.helpers import (
    assert_same_rows,
    claim,
    make_claims_df,
    make_df,
    get_physical_plan,
    session_settings,
)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, either_scale, how):
    keys = ["hot"] * 30 + [None] * 20 + ["unlisted"] * 10 + ["a", "b"]
    df = make_df(spark, [(key,) for key in keys], "key string")
    lookup_df = make_df(
        spark, [("hot", 1), ("a", 2), ("z", 3), (None, 4)], "key string, value int"
    )
    assert_same_rows(
        lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_table_above_broadcast_threshold_is_shuffled(spark, as_if_huge):
    assert "Broadcast" not in get_physical_plan(
        lookup(spark.range(9), spark.range(5), ["id"])
    )


def test_many_rows_from_small_files_are_not_broadcast(spark):
    lookup_df = materialize(spark.range(300_000))
    exploded_df = materialize(spark.range(9)).withColumn(
        "copy", explode(lit([*range(20)]))
    )
    assert skew.is_within_broadcast_threshold(
        lookup_df
    ) and skew.is_within_broadcast_threshold(exploded_df)
    assert "Broadcast" not in get_physical_plan(
        lookup(exploded_df, lookup_df, ["id"], "inner")
    )
    assert "Broadcast" not in get_physical_plan(
        skew.filter_by_keys(exploded_df, lookup_df, ["id"])
    )


def test_identical_rows_of_skewed_key_are_salted_evenly(spark):
    key = when(col("id") % 3 != 0, col("id")).alias("key")
    df = spark.range(0, 1_200_000, numPartitions=40).select(key)
    skewed_keys = find_skewed_keys(df, ["key"])
    assert [row.key for row in skewed_keys.parts.collect()] == [None]
    max_count_df = (
        skewed_keys.spread(skewed_keys.heavy_rows(df))
        .groupBy(SALT)
        .count()
        .agg(F.max("count"))
    )
    assert max_count_df.first()[0] <= 60_000


def test_contiguous_rows_of_skewed_key_are_salted_evenly(spark):
    key = least("id", lit(800_000))
    df = spark.range(0, 1_200_000, numPartitions=3).withColumn("key", key)
    skewed_keys = find_skewed_keys(df, ["key"])
    max_count_df = (
        skewed_keys.spread(skewed_keys.heavy_rows(df))
        .groupBy(SALT)
        .count()
        .agg(F.max("count"))
    )
    assert max_count_df.first()[0] <= 60_000


def test_window_mean_keeps_precision_for_non_skewed_key(spark):
    claims_df = spark.range(40_000).selectExpr(
        "'lab' AS provider_id", "'P' AS procedure_code", "987610.1D AS billed_amount"
    )
    deviations_df = add_group_features(claims_df, [USUAL_BILL]).select(
        billed_deviation()
    )
    assert "Window" in get_physical_plan(
        deviations_df
    ) and deviations_df.distinct().collect() == [(0.0,)]


def test_constant_billed_amount_has_zero_deviation_at_scale(spark):
    claims_df = spark.range(0, 10_000_000, numPartitions=2).selectExpr(
        "'lab' AS provider_id", "'P' AS procedure_code", "9876.1D AS billed_amount"
    )
    deviations_df = add_group_features(claims_df, [USUAL_BILL]).select(
        billed_deviation()
    )
    assert deviations_df.distinct().collect() == [(0.0,)]


def test_row_numbering_distributes_ties_across_tasks(spark, as_if_huge):
    df = spark.range(0, 900, numPartitions=9).select(
        least("id", lit(100)).alias("value")
    )
    numbered_df = number_rows(df, ["value"], "no")
    assert sorted(map(tuple, numbered_df.select("no", "value").collect())) == [
        (i + 1, min(i, 100)) for i in range(900)
    ]
    assert len(numbered_df.inputFiles()) == 3


def test_running_totals_carry_across_partitions(spark, either_scale):
    rng = random.Random(1)
    groups = ["a"] * 3 + ["big"] * 80 + ["c"] + ["d"] * 6
    rows = [
        (group, position, rng.randrange(9)) for position, group in enumerate(groups)
    ]
    df = make_df(spark, rows, "group string, place int, n int")
    totals_df = running_totals(df, [desc("place")], {"sum": "n"}, by=["group"])

    expected = set()
    for group in set(groups):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        sums = list(accumulate(n for _, _, n in group_rows))
        expected |= {
            (*row, running_total, sums[-1])
            for row, running_total in zip(group_rows, sums)
        }
    assert Counter(map(tuple, totals_df.collect())) == Counter(expected)


def test_row_numbering_and_running_totals_handle_empty_input(spark):
    empty_df = spark.range(5).filter("id < 0")
    assert number_rows(empty_df, ["id"], "no").collect() == []
    assert running_totals(empty_df, ["id"], {"sum": "id"}).collect() == []


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 2)
    assert ", 3, Partial" in get_physical_plan(
        top_per_group(df, ["group"], ["id"], 3, "rank")
    )


def test_feature_engineering_uses_two_shuffles(spark, small_data):
    assert (
        get_physical_plan(engineer_features(CLAIMS.read(spark, small_data))).count(
            "Exchange"
        )
        == 2
    )


def test_patient_windows_run_once_with_skewed_provider_and_patient(spark, monkeypatch):
    rows = [
        claim(f"c{i}", patient_id=str(i * (i % 2)), provider_id=str(i * (i % 3)))
        for i in range(60)
    ]
    claims_df, plans = make_claims_df(spark, rows), []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(history, "materialize", materialize_spy)
    with session_settings(spark, {HEAVY_KEY_SETTING: "10"}):
        features_df = engineer_features(claims_df)
    combined_plans = "".join([*plans, get_physical_plan(features_df)])
    assert len(plans) == 2 and combined_plans.count("Window [lag(date_of_service") == 1
    assert_same_rows(features_df, engineer_features(claims_df))


def test_batch_above_broadcast_threshold_recomputes_only_affected_patients(
    spark, as_if_huge, output, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_PUSHED_KEYS", 1)
    job = streamed.PatientHistory(output)
    recomputed_rows = []
    job.apply(
        make_claims_df(
            spark, [claim(str(i), patient_id=str(i % 20)) for i in range(40)]
        ),
        0,
    )

    def add_group_features_spy(df, features):
        recomputed_rows.extend(df.collect())
        return add_group_features(df, features)

    monkeypatch.setattr(streamed, "add_group_features", add_group_features_spy)
    job.apply(
        make_claims_df(spark, [claim(f"n{i}", patient_id=str(i)) for i in (1, 2)]), 1
    )
    assert Counter(row.patient_id for row in recomputed_rows) == {"1": 3, "2": 3}


def test_rule_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_physical_plan(rules.rule_reason_code(spark, small_data))
    assert "PushedFilters: [In(reason_code" in plan
    assert "patient_id" not in plan
