"""Test the quality rule cascade on synthetic low-quality text."""

import time

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsift.llm.quality_rules import (
    QualityRule,
    apply_quality_rules,
    compute_text_counts,
    profile_rules,
    ratio,
)
from tests.helpers import collect_by_key, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_words,
    make_edge_case_documents,
    collect_and_check_passthrough,
)

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "é#", "<|>", " ", " ", "\n", "\r\n", "\x1c", "\xa0"]
)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS, max_size=60).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_text_counts_match_brute_force(texts):
    counts = compute_text_counts(pa.array(texts, pa.string()))
    for i, expected in enumerate(map(brute_force.text_counts, texts)):
        assert {name: counts[name][i] for name in expected} == expected


def test_low_quality_texts_are_rejected_by_expected_rule(spark):
    words = list(dict.fromkeys(generate_words(200, seed=1)))[:100]
    rule_by_text = {
        " ".join(words[:50]): None,
        " ".join(words[:49]): "base",
        " ".join(words[:75] + words[:25]): None,
        " ".join(words[:74] + words[:26]): "base",
        " ".join(word * 3 for word in words): "word_length",
        " ".join(words) + "#" * 10: None,
        " ".join(words) + "#" * 11: "symbols",
        "\n".join(f"{word}\nmenu" for word in words): "repeated_lines",
        "\n- ".join(word * 2 for word in words): "bullet_lines",
        "...\n".join(words): "ellipsis_lines",
        " ".join(map(str, range(1000, 1100))): "few_letters",
        " ".join(words).upper(): "shouting",
        "\ufffd ".join(words): "broken_text",
    }
    result_df = apply_quality_rules(documents(spark, rule_by_text))
    expected = {
        text: (rule, rule is None, rule == "base")
        for text, rule in rule_by_text.items()
    }
    assert (
        collect_by_key(result_df, "text", "rejected_by", "kept", "base_failed")
        == expected
    )


def test_rule_with_most_rejections_per_cost_runs_first(spark):
    def slow_metric(texts):
        np.sort(np.random.default_rng(0).random(2_000_000))
        return np.asarray(texts["n_words"])

    words_per_line = ratio("n_words", "n_lines")
    rules = [
        QualityRule("slow", slow_metric, at_most=55),
        QualityRule("rare", words_per_line, at_most=259),
        QualityRule("best", words_per_line, at_most=60),
    ]
    docs = documents(spark, [generate_text(n, seed=n) for n in range(51, 261)])
    counts_df = apply_quality_rules(docs, rules).groupBy("rejected_by").count()
    assert collect_by_key(counts_df, "rejected_by", "count") == {
        None: 5,
        "slow": 5,
        "best": 200,
    }


def test_profiling_batches_sample_across_partitions_and_excludes_warmup(spark):
    calls = []

    def high_overhead_metric(texts):
        deadline = time.process_time() + (0.05 if calls else 0.5)
        while time.process_time() < deadline:
            pass
        calls.append(len(texts))
        return np.zeros(len(texts))

    docs = documents(
        spark, [generate_text(60, seed) for seed in range(24)]
    ).repartition(12)
    profile = profile_rules(
        docs, [QualityRule("costly", high_overhead_metric)], sample_rows=100
    ).first()
    assert profile.tried == 24 and 0.05 <= profile.seconds < 0.3


def test_later_rules_skip_rejected_rows(spark):
    def assert_short_texts(texts):
        assert np.max(texts["n_words"]) <= 60
        return np.zeros(len(texts))

    rules = [
        QualityRule("long", ratio("n_words", "n_lines"), at_most=60),
        QualityRule("next", assert_short_texts),
    ]
    docs = documents(spark, [generate_text(n, seed=n) for n in range(51, 71)])
    assert apply_quality_rules(docs, rules, sample_rows=0).filter("kept").count() == 10


def test_edge_case_counts_are_computed_per_row_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(200_000, seed=2),
        *[generate_text(60, seed=3)] * 2,
    ]
    rows = collect_and_check_passthrough(
        apply_quality_rules(make_edge_case_documents(spark, texts)), "n_words"
    )
    for row, expected in zip(rows, map(brute_force.text_counts, texts), strict=True):
        assert expected.items() <= row.asDict().items()
    assert [row.kept for row in rows] == [False] * len(EDGE_CASE_TEXTS) + [True] * 3


def test_empty_input_yields_empty_output_without_shuffle(spark):
    result_df = apply_quality_rules(spark.range(0).selectExpr("string(id) AS text"))
    assert result_df.collect() == []
    assert "Exchange" not in get_physical_plan(result_df)
